"""Encode texts into SentencePiece ids and decode them, for many words at a time.

Texts are cut where no piece crosses: before spaces and, if the model allows
it, between letters and other characters, so that words repeat more often.
Each distinct word is encoded once per batch.  Words of equal length advance together as rows
of one matrix, and the pieces are looked up by substring hash among the
sorted piece keys.  Unigram models take the best path (Viterbi).  For BPE
models the best path by score gives other ids than the model's own merges,
so there the best-scored neighbours are merged, one pair per word and step.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from leadflow.llm.common import read_table

SPACE = "▁"  # stands for a space inside pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LETTER_RUNS = re.compile(rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^\w{SPACE}]|[\d_²])+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256
CACHED_WORDS = 200_000
CELLS = 400_000  # characters in one matrix of words
UNIGRAM, BYTE, NORMAL = 1, 6, 1


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class Pieces:
    """The pieces of a SentencePiece model and the two directions of encoding."""

    def __init__(self, model: bytes):
        self.model = model
        proto = ModelProto.FromString(model)
        self.is_unigram = proto.trainer_spec.model_type == UNIGRAM
        names = [p.piece for p in proto.pieces]
        if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names):
            raise ValueError("the model has pieces that continue after a space")
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.longest = max(map(len, names))
        self.powers = BASE ** np.arange(LONG_WORD + 1, dtype=np.uint64)
        usable = [i for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        keys = np.array([prefix_hashes(self.codes([names[i]]))[0, -1] for i in usable], dtype=np.uint64)
        order = np.argsort(keys)
        self.unit = WORDS if any(len(LETTER_RUNS.findall(names[i])) > 1 for i in usable) else LETTER_RUNS
        self.keys, self.ids = keys[order], np.array(usable, dtype=np.int32)[order]
        self.scores = np.array([proto.pieces[i].score for i in self.ids], dtype=np.float64)
        raw = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.raw = [raw.get(i, b"" if p.type == 3 else names[i].encode()) for i, p in enumerate(proto.pieces)]
        self.cache: dict[str, bytes] = {}  # the ids of each word as 32-bit integers

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "library"} | {"cache": {}}

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "replace"), dtype=np.uint32).reshape(len(words), -1).astype(np.uint64)

    def look_up(self, prefixes: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place among the sorted keys of the substrings of ``rows`` from start to end, or -1."""
        key = prefixes[rows, end] - prefixes[rows, start] * self.powers[end - start]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (end - start <= self.longest), at, -1)

    def best_paths(self, prefixes: np.ndarray) -> np.ndarray:
        """Marks where the pieces of the highest-scored path through each row start."""
        n, length = prefixes.shape[0], prefixes.shape[1] - 1
        rows, best = np.arange(n), np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((n, length + 1), dtype=np.int64)
        unknown = self.scores.min() - 10
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            at = self.look_up(prefixes, rows[:, None], starts, end)
            step = np.where(at >= 0, self.scores[at], -np.inf)
            step[:, -1] = np.where(at[:, -1] >= 0, step[:, -1], unknown)
            total = best[:, starts] + step
            choice = total.argmax(axis=1)
            best[:, end], back[:, end] = total[rows, choice], starts[choice]
        marks, place = np.zeros((n, length), dtype=bool), np.full(n, length)
        while place.any():
            place = back[rows, place]
            marks[rows, place] = True
        return marks

    def merged(self, prefixes: np.ndarray) -> np.ndarray:
        """Marks where pieces start after merging, in each row, the best-scored neighbours until none form a piece."""
        n, length = prefixes.shape[0], prefixes.shape[1] - 1
        cuts, rows, marks = np.tile(np.arange(length + 1), (n, 1)), np.arange(n), np.zeros((n, length), dtype=bool)

        def scored(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            at = self.look_up(prefixes, rows, start, end)
            return np.where(at >= 0, self.scores[at], -np.inf)

        # Score of each pair of neighbours; the last column stays empty.
        score = np.column_stack([scored(rows[:, None], cuts[:, :-2], cuts[:, 2:]), np.full(n, -np.inf)])
        while len(rows):
            pair = score.argmax(axis=1)
            more = score[np.arange(len(rows)), pair] > -np.inf
            marks[rows[~more, None], cuts[~more, :-1]] = True
            rows, cuts, score, pair = rows[more], cuts[more], score[more], pair[more]
            cuts = cuts[np.arange(cuts.shape[1]) != pair[:, None] + 1].reshape(len(rows), cuts.shape[1] - 1)
            score = score[np.arange(score.shape[1]) != pair[:, None]].reshape(len(rows), score.shape[1] - 1)
            for near in (pair - 1, pair):  # only the pairs beside the merged one have changed
                r = np.flatnonzero((near >= 0) & (near + 2 < cuts.shape[1]))
                score[r, near[r]] = scored(rows[r], cuts[r, near[r]], cuts[r, near[r] + 2])
        return marks

    def spelled(self, piece: int, letter: str) -> list[int]:
        """A found piece's id; for -1 the ids that stand for a letter without a piece."""
        if piece >= 0:
            return [piece]
        return [self.byte_ids.get(b, self.unknown) for b in letter.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of equal length, each word's as the bytes of 32-bit integers."""
        prefixes = prefix_hashes(self.codes(words))
        rows, start = np.nonzero(self.best_paths(prefixes) if self.is_unigram else self.merged(prefixes))
        end = np.append(start[1:], 0)
        end[end == 0] = prefixes.shape[1] - 1
        at = self.look_up(prefixes, rows, start, end)
        ids = np.where(at >= 0, self.ids[at], -1).astype(np.int32)
        bounds, raw = np.append(np.flatnonzero(start == 0), len(start)).tolist(), ids.tobytes()
        out = [raw[4 * a:4 * b] for a, b in pairwise(bounds)]
        for row in np.unique(rows[ids < 0]).tolist():
            own = slice(bounds[row], bounds[row + 1])
            parts = [self.spelled(i, words[row][a]) for i, a in zip(ids[own].tolist(), start[own].tolist())]
            out[row] = np.array([i for part in parts for i in part], dtype=np.int32).tobytes()
        return out

    def encode_long(self, word: str) -> bytes:
        """The library's ids of a word, which it always reads as if a space stood before it."""
        if word[0] == SPACE:
            ids = self.library.encode(word[1:])
        else:  # no piece crosses from a letter to another character or back
            lead = "." if LETTER_RUNS.match(word + "a").end() > len(word) else "a"
            ids = self.library.encode(lead + word)[len(self.library.encode(lead)):]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        units = [self.unit.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        needed = {w for text in units for w in text}
        if len(self.cache) > CACHED_WORDS:  # words of these texts are likely to be common ones
            self.cache = {w: self.cache[w] for w in needed & self.cache.keys()}
        new: dict[int, list[str]] = {}
        for word in needed - self.cache.keys():
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            if length > LONG_WORD:  # one long word would need as many steps as it has characters
                self.cache.update((w, self.encode_long(w)) for w in words)
                continue
            step = CELLS // length
            for i in range(0, len(words), step):
                self.cache.update(zip(words[i:i + step], self.encode_words(words[i:i + step])))
        return [np.frombuffer(b"".join([self.cache[w] for w in text]), dtype=np.int32) for text in units]

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


def encode_texts(docs: DataFrame, text: str, model: bytes) -> DataFrame:
    """Add ``ids`` (array of int, empty for null texts) and ``round_trip``: whether they decode to the same text.

    Only a text that itself holds the character U+2581 does not come back,
    because it reads as a space.  Columns of these names are replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model))  # as large as the model's vocabulary

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def convert(texts: pa.Array) -> pa.Array:
        ids, same = [np.zeros(0, dtype=np.int32)], []
        ends = [0]
        for start in range(0, len(texts), 500):
            part = texts[start:start + 500].to_pylist()
            found = pieces.value.encode(part)
            same += [pieces.value.decode(i.tolist()) == (t or "") for i, t in zip(found, part)]
            ends += (ends[-1] + np.cumsum([len(i) for i in found])).tolist()
            ids.append(np.concatenate(found))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    out = docs.drop("ids", "round_trip").withColumn("__found", convert(F.col(text)))
    return out.withColumns({"ids": F.col("__found.ids"), "round_trip": F.col("__found.round_trip")}).drop("__found")


def decode_ids(docs: DataFrame, ids: str, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of an array of ids; null ids give null."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model))

    @F.pandas_udf("string")
    def convert(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: None if r is None else pieces.value.decode(r.tolist()))

    return docs.withColumn("decoded", convert(F.col(ids)))


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Ids of every document's text, their number, and whether they decode to the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, "text", read_model(model_file)).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")
