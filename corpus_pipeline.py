"""From raw documents to training sequences: drop toxic documents, remove boilerplate lines,
near-duplicate documents and repeated passages, and pack what is left.

Each stage takes all documents that the one before kept, and its result is written before
the next one reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.boilerplate_lines import without_widespread_lines
from pyroframe.llm.files import kept, table
from pyroframe.llm.near_duplicates import near_duplicates
from pyroframe.llm.packing import pack, pieces
from pyroframe.llm.repeated_spans import without_repeats
from pyroframe.llm.tokens import tokenizer_file
from pyroframe.llm.toxicity import held_out, toxicity

LEAST_SIMILARITY = 80  # percent of shingles that near duplicates share


def _changed(docs: DataFrame, removed: str) -> DataFrame:
    """Documents whose text was shortened, without those that have no text left."""
    emptied = (F.col(removed) > 0) & (F.trim(F.translate("text", "\r\n\t", "   ")) == "")
    sized = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return docs.where(~F.coalesce(emptied, F.lit(False))).drop(removed).withColumns(sized)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity models don't reject."""
    rejected = toxicity(docs, table(spark, folder, "labels").where(~held_out())).where("predicted = 1")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that many sources have."""
    return _changed(without_widespread_lines(docs), "removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of equal ones."""
    found = kept(near_duplicates(docs, LEAST_SIMILARITY).select("doc_id", "kept"), "duplicates")
    rest = docs.join(found.where("not kept"), "doc_id", "left_anti").select(docs.columns)
    repeated = kept(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return rest
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(rest.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier place has too."""
    return _changed(without_repeats(docs), "removed_words")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training sequence."""
    return pack(kept(pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
