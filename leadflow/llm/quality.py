"""Quality rules that clean line by line first and judge a document by what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import let, read_table, words_of

SYMBOLS = r"[#*$%&|<>]+"
# Phrases of page furniture rather than prose.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|"
    r"enable javascript|subscribe to our newsletter|click here|sign (in|up) (now|here|to)|share (this|on)|"
    r"licensed under|copyright \(c\)|lorem ipsum)\b"
)
MENU_GAP = r"\s[|>»•·/]\s"
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*\s*$"
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts that have a
    repeated window sort theirs; there, each repeated window adds the
    words that the previous one has not covered.
    """
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.when(F.size(h) >= WINDOW, F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
        )).otherwise(F.array().cast("array<bigint>"))

    def covered(sorted_windows: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(sorted_windows, i)["h"] == e["h"], F.lit(False))
        # At the first entry i - 1 is -1, for which get() gives null.
        repeated = F.filter(sorted_windows, lambda e, i: same(e, i - 1) | same(e, i + 1))
        starts = F.sort_array(F.transform(repeated, lambda e: e["p"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    def count(w: Column) -> Column:
        keyed = F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(F.sort_array(keyed), covered))

    return let(hashed, lambda h: let(windows(h), count))


def line_fails(line: Column) -> Column:
    """True for a line that is navigation, boilerplate, symbol noise or a short fragment without a sentence end.

    Lines without a word never fail.
    """
    letters = F.length(F.regexp_replace(line, r"\s+", ""))
    symbols = letters - F.length(F.regexp_replace(line, r"[\s#*$%&|<>]+", ""))
    n_words = F.size(words_of(line))
    menu = F.size(F.split(line, MENU_GAP)) > 3
    fragment = (n_words < 4) & ~line.rlike(SENTENCE_END)
    return (n_words > 0) & (menu | (line.rlike(BOILERPLATE) & (n_words < 40)) | (symbols * 10 > letters) | fragment)


def clean_lines(df: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Add measures of the text, ``clean_text`` without its failing lines, and ``kept``.

    A document is rejected when it has fewer than 10 words, when more than
    a fifth of its words lie in repeated five-word windows, or when the
    removed lines held more than ``max_loss`` of its word characters.  A
    null text counts as empty and is rejected.  Columns of the table named
    like the added ones are replaced; rows are judged one by one, so
    repeated rows get equal results.
    """
    whole = F.coalesce(df[text], F.lit(""))
    out = df.withColumns({"__words": words_of(whole), "__lines": F.split(whole, "\n")})
    out = out.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(F.filter("__lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                           lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("long"),
        "clean_text": F.array_join(F.filter("__lines", lambda x: ~line_fails(x)), "\n"),
    })
    left = F.length(F.array_join(words_of(F.col("clean_text")), ""))
    out = out.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return out.withColumn("kept", ~F.col("base_failed") & (left >= (1 - max_loss) * F.col("word_chars"))).drop("__words", "__lines")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
