"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the operators use themselves.
CLASHING = ["id", "row", "version", "spans", "line", "site", "place", "word", "key", "task", "part", "rank", "slice", "length", "signature", "gone", "number"]


def sentence(seed: int, words: int = 12) -> str:
    """A sentence of invented words, another one for each seed."""
    return " ".join(f"w{seed * 7919 + k * 104729 % 9973}x" for k in range(words)) + "."


def story(seed: int, sentences: int = 12) -> str:
    return " ".join(sentence(seed * 1000 + k) for k in range(sentences))


def odd_rows() -> list[tuple]:
    long = " ".join(sentence(50_000 + k) for k in range(3000))
    rows = [
        (1, story(1), "en", "a", 1), (2, None, "en", "a", None), (3, "", None, "b", 0), (4, " \n\t ", "en", None, 4), (5, long, None, None, None),
        (6, story(1), "en", "b", 1), (7, "one", "en", "c", 3), (8, "ONE", "en", "d", 3), (9, "é 漢字 👍 it's 'S <|endoftext|> \x1c\x85 end", "en", "e", 5),
        (10, story(2) + "\nshared line of words\n" + story(3), "en", "a", 1), (11, "x" * 5000, "en", "f", 5000),
    ]
    return [*rows, rows[0], (12, "aa bb " * 400, "en", "a", 1)]


def documents(spark: SparkSession, rows: list[tuple] | None = None, clashing: bool = True) -> DataFrame:
    docs = spark.createDataFrame(odd_rows() if rows is None else rows, COLUMNS)
    return docs.selectExpr("*", *[f"'{name}' as `{name}`" for name in CLASHING]) if clashing else docs
