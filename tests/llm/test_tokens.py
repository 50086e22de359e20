"""SentencePiece ids against the library, for the BPE model and a unigram model made from its pieces."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from leadflow.llm import tokens


def unigram_model():
    """The BPE model's pieces with made-up scores, marked as a unigram model."""
    proto, rng = ModelProto.FromString(tokens.read_model()), random.Random(4)
    proto.trainer_spec.model_type = tokens.UNIGRAM
    for piece in proto.pieces:
        if piece.type == tokens.NORMAL:
            piece.score = -rng.uniform(3, 14)
    return proto.SerializeToString()


ODD = ["", " ", "   ", "a", " a  b ", "Hello\tworld\n\n x", "é漢字 🎉 ­​", "\x00 \x7f", "x" * 3000, "ab" * 200 + " c", "1234567890 " * 30, "a" + "-1" * 400 + "é" * 300 + "=" * 301, "x²." * 9 + "a_b1,c\n\nd.\te", "<s> </s> <unk> <0x41>"]


@pytest.mark.parametrize("model", [tokens.read_model(), unigram_model()], ids=["bpe", "unigram"])
def test_ids_equal_the_library(spark, sf001, model):
    scores = {p.piece: p.score for p in ModelProto.FromString(model).pieces if p.type == tokens.NORMAL}
    library, pieces = SentencePieceProcessor(model_proto=model), tokens.Pieces(model)
    texts = ODD + [r.text[:5000] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(150).collect()]
    for text, ids in zip(texts, pieces.encode(texts)):
        if ids.tolist() != library.encode(text):
            # Two unigram paths can have equal scores; the library's single precision then picks either.
            total = lambda found: sum(scores.get(library.id_to_piece(i), 0.0) for i in found)
            assert pieces.is_unigram and total(ids.tolist()) == pytest.approx(total(library.encode(text))), text[:60]
        assert pieces.decode(ids.tolist()) == text


def test_registered_columns_equal_the_library(spark, odd_dir):
    library = SentencePieceProcessor(model_proto=tokens.read_model())
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    expected = [(doc, ids, len(ids), True) for doc, text in texts for ids in [library.encode(text)]]
    got = [(r.doc_id, r.ids, r.n_tokens, r.round_trip) for r in tokens.document_tokens(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_common_words_outlive_a_full_cache(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 5)
    library, pieces = SentencePieceProcessor(model_proto=tokens.read_model()), tokens.Pieces(tokens.read_model())
    for i in range(20):
        texts = [f"the cat{i} and the dog{i}x", "the end"]
        assert [ids.tolist() for ids in pieces.encode(texts)] == library.encode(texts)
    assert len(pieces.cache) < 30


def test_columns_for_odd_rows(spark):
    df = spark.createDataFrame([(0, None, 1), (1, "", 1), (2, "two words", 1), (2, "two words", None), (3, "a▁b", 1)], "doc_id long, text string, ids int")
    out = tokens.decode_ids(tokens.encode_texts(df, "text", tokens.read_model()), "ids", tokens.read_model()).orderBy("doc_id").collect()
    assert [r.round_trip for r in out] == [True, True, True, True, False]
    assert [r.decoded for r in out] == ["", "", "two words", "two words", "a b"]
    assert tokens.encode_texts(df.limit(0), "text", tokens.read_model()).count() == 0
