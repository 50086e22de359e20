"""Pack tokenised documents into sequences of fixed length, with little padding.

Harmonic packing: a piece of at most 1/j of a sequence belongs to class j,
and a sequence of that class takes exactly j of them.  No search for room
is needed, so every worker fills its own sequences alone.  A document whose
length would leave much room in its class is cut first: its front part gets
the exact length of the next class, and the rest is classed again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from leadflow.llm.common import read_table, stored

CAPACITY = 2048
END_ID = 1
SPARE = 64  # a class may leave this fraction of a sequence empty
GROUP_PIECES = 100_000  # pieces that one worker packs together
CACHED_WORDS = 300_000
BATCH_TEXTS = 200

WORD_END = "</w>"
# Words whose lower case and composed form are plain; İ is not, as its lower case has two characters.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]*")
# The parts that the tokenizer takes apart within a word: endings, letters, single digits, other marks.
PART = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\n]|_)+")


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        piece = rest if capacity - fit * rest <= capacity // SPARE else capacity // (fit + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary as bytes and merge ranks, with a space for the end of a word.

    In tokenizer files every byte is written as a character: printable
    ones as themselves, the others in order as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in piece.removesuffix(WORD_END)) + b" " * piece.endswith(WORD_END): i for piece, i in vocabulary.items()}


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    Made for lower-casing BPE models that mark word ends and drop white
    space: a word's ids then do not depend on its neighbours.  Words of
    Latin letters, digits and ASCII marks are normalised here and merged
    many at a time; any other word goes to the tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        content = json.loads(tokenizer)
        if content["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("the tokenizer does not mark word ends")
        special = {token["content"] for token in content["added_tokens"]}
        ranks = merge_ranks({piece: i for piece, i in content["model"]["vocab"].items() if piece not in special})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.merges = Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n"]
        self.cache: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words to the cache."""
        latin = [word for word in words if LATIN.fullmatch(word) and not self.special.search(word)]
        # Each part of a word closed by a space, each word by a line break, whose id then parts the words.
        lines = PART.sub(r"\g<0> ", "\n".join([*latin, ""]).lower())
        ids = self.merges.encode_to_numpy(lines).astype("<u4")
        ends = (np.flatnonzero(ids == self.line_break) * 4).tolist()
        found = ids.tobytes()
        self.cache.update(zip(latin, [found[a:b] for a, b in zip([0, *[end + 4 for end in ends]], ends)]))
        for word in words.difference(latin):
            self.cache[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        units = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*units).difference(self.cache))
        return [b"".join(map(self.cache.__getitem__, text)) for text in units]


def document_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of every document: key, start, length, ids_crc32, doc_tokens and, if wanted, ids."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), BATCH_TEXTS):
                part, rows = batch[i:i + BATCH_TEXTS], []
                for name, found in zip(part["key"], words.encode(part["text"])):
                    ids, start = found + end, 0
                    for length in cut(len(ids) // 4, capacity):
                        own = ids[4 * start:4 * (start + length)]
                        rows.append((name, start, length, zlib.crc32(own), len(ids) // 4, own if with_ids else None))
                        start += length
                out = pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens", "ids"])
                yield out.astype({"key": part["key"].dtype})

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    cuts = source.mapInPandas(pieces, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return cuts if with_ids else cuts.drop("ids")


def fill(size: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of the given sizes.

    Class j fills sequences of exactly j pieces.  What is left of each
    class, fewer than j pieces, goes from long to short into the first
    sequence with room.
    """
    order = np.argsort(-size, kind="stable")
    size = size[order]
    each = capacity // size  # ascending
    first, end = np.searchsorted(each, each), np.searchsorted(each, each, "right")
    place, row = np.arange(len(size)) - first, np.arange(len(size))
    whole = place < (end - first) // each * each
    opens = whole & (place % each == 0)
    sequence, before = np.cumsum(opens) - 1, np.cumsum(size) - size
    offset = before - before[np.maximum.accumulate(np.where(opens, row, 0))]
    used: list[int] = []
    for i in row[~whole].tolist():
        at = next((s for s, n in enumerate(used) if n + size[i] <= capacity), len(used))
        if at == len(used):
            used.append(0)
        sequence[i], offset[i] = opens.sum() + at, used[at]
        used[at] += int(size[i])
    back = np.argsort(order)
    return sequence[back], offset[back]


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Put the token ids of all documents, each closed by ``end_id``, into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the content of a tokenizer file.  Returns one row per
    piece of a document: ``key``, start (its document's ids before it),
    length, ids_crc32, doc_tokens (all ids of the document), sequence_id,
    offset (where it stands in the sequence) and, unless switched off, ids
    (little-endian unsigned 32-bit integers).

    A null or empty text is the end id alone.  Null, repeated or equal keys
    are packed like any other row; columns other than key and text are left
    out, so their names cannot clash.  An empty table gives an empty result.
    """
    pieces = document_pieces(docs, key, text, tokenizer, capacity, end_id, with_ids)
    # Stored once, so that texts are encoded once and the row numbers stay as they are.
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "packing")
    groups = -(-rows.count() // GROUP_PIECES) or 1

    def fill_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        sequence, offset = fill(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["worker"] * 2**32 + sequence, offset=offset).drop(columns=["worker", "row"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    spread = rows.withColumn("worker", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return spread.groupBy("worker").applyInPandas(fill_group, schema).withColumnRenamed("key", key)


def sequences(pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens and ids, padded unless the length is a power of two."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.reduce(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    found = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    exact = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    width = F.when(exact, F.col("n_tokens")).otherwise(capacity) * 4
    return found.withColumn("ids", F.rpad("ids", width.cast("int"), F.lit(pad_id.to_bytes(4, "little"))))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the word-end BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, "doc_id", "text", read_tokenizer(), with_ids=False)
