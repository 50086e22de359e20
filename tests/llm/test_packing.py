"""Packed sequences against plain encoding of every text."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadflow.llm import packing


@pytest.mark.parametrize("length", [1, 2, 31, 66, 700, 1025, 1500, 2047, 2048, 2049, 99_999])
def test_cuts_leave_little_room(length):
    pieces = packing.cut(length)
    assert sum(pieces) == length and len(pieces) <= length // 2048 + 5
    assert all(2048 - 2048 // p * p <= 45 for p in pieces)


def test_word_ids_equal_the_tokenizer():
    rng, tokenizer = random.Random(6), packing.read_tokenizer()
    marks = "abcdefgxyzABZ019.,'_-!<|>éÉßŒĳſŉ÷×İıñçΣσς漢字🎉\u0301\u00a0\u2028\x00\x1f\t "
    texts = ["".join(rng.choices(marks, k=rng.randint(1, 30))) for _ in range(5000)]
    texts += ["it's we'll they'RE 'sx ''s x's.", "<|endoftext|>x a<|startoftext|>", "ABC" * 2000, "e\u0301 \u0301x İstanbul ΟΔΟΣ", "", " ", "\n\n"]
    wanted = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordTokenizer(tokenizer).encode(texts)] == wanted


def test_sequences_hold_every_id_once(spark, sf001):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    odd = spark.createDataFrame([(None, None), (-1, ""), (-1, " \n\n "), (-2, "é é 'S it's ,.!? <|endoftext|>x"), (-3, "word " * 30_000)], "doc_id long, text string")
    docs = docs.union(odd).union(odd)
    pieces = packing.pack(docs, "doc_id", "text", tokenizer).toPandas()

    parts = {}
    for r in pieces.itertuples():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        parts.setdefault(None if r.doc_id != r.doc_id else r.doc_id, []).append((r.start, r.ids))
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes())
    assert parts.keys() == texts.keys()
    for doc, wanted in texts.items():
        if len(wanted) == 1:
            assert b"".join(ids for _, ids in sorted(parts[doc])) == wanted[0]
        else:
            assert sum(len(ids) for _, ids in parts[doc]) == sum(map(len, wanted))

    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 2048
    full = -(-pieces["length"].sum() // 2048)
    assert pieces["sequence_id"].nunique() <= 1.03 * full + 1


def test_whole_sequences_are_padded_unless_a_power_of_two(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d " * 13), (3, "e")], "id long, text string")
    found = packing.sequences(packing.pack(docs, "id", "text", packing.read_tokenizer(), capacity=16), 16, pad_id=7).collect()
    assert sum(r.n_tokens for r in found) == 4 + 14 + 2
    for r in found:
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert len(ids) == (r.n_tokens if r.n_tokens in (1, 2, 4, 8, 16) else 16) and (ids[r.n_tokens:] == 7).all()
    assert packing.pack(docs.limit(0), "id", "text", packing.read_tokenizer()).count() == 0
