"""Removing passages that stand in several documents, or several times in one.

Texts are cut into sentences, at commas, semicolons and colons too, so that a passage that
begins and ends amid longer sentences still holds whole ones; from its word number
``LONG_SENTENCE`` on a sentence is also cut behind words that their hash picks, one in four.
From every sentence on the shortest run of consecutive sentences with at least
``SPAN_WORDS`` words is hashed, and so is the shortest one that ends a text.
Of equal runs, in all documents, the first stays; sentences covered by any other go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.shingles import Words, mixed, runs
from pyroframe.llm.wordpieces import text_blocks

SPAN_WORDS = 20
LONG_SENTENCE = 3
ENDINGS = ".,;:!?"
_U = np.uint64


def sentence_spans(texts: list[str | None], least: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the runs of sentences of all texts: the text's number, the first word and the word
    behind the last, counted in the text, and the hash of the words."""
    words = Words(texts)
    last = np.zeros(len(words.begins), bool)  # whether a sentence ends with the word
    last[words.starts[1:][np.diff(words.starts) > 0] - 1] = True
    last |= np.isin(words.data[words.ends - 1], list(ENDINGS.encode()))
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    last[:-1] |= breaks[words.begins[1:]] > breaks[words.ends[:-1]]
    place = np.arange(len(last))
    since = place - np.maximum.accumulate(np.where(np.append(True, last[:-1]), place, 0)) if len(last) else place
    last |= (since + 1 >= LONG_SENTENCE) & (words.hashes % _U(4) == 0)
    ends = np.flatnonzero(last) + 1
    begins = np.concatenate([[0], ends[:-1]])[:len(ends)]
    behind = words.starts[np.searchsorted(words.starts, begins, "right")]  # the end of the sentence's text
    reach = np.append(ends, len(last) + 1)[np.searchsorted(ends, begins + least)]
    full = reach <= behind
    closing = (begins + least <= behind) & (np.append(begins[1:], len(last)) + least > behind) & ~(full & (reach == behind))
    begins, ends = np.concatenate([begins[full], begins[closing]]), np.concatenate([reach[full], behind[closing]])
    text = np.searchsorted(words.starts, begins, "right") - 1
    hashes = mixed(runs(words.hashes, begins, ends) + (ends - begins).astype(_U))
    return text, begins - words.starts[text], ends - words.starts[text], hashes.view(np.int64)


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of all texts. ``again`` marks those that their text has before, or a text of
    the same block with a smaller id."""
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for part in text_blocks(texts, 2_000_000):
            text, begins, ends, hashes = sentence_spans(texts[part])
            order = np.lexsort((begins, hashes, text))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()[text + part.start]
            named = ids > np.iinfo(np.int64).min
            order = np.flatnonzero(named)[np.lexsort((ids[named], hashes[named]))]
            fresh = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[:len(order)]
            again[order] |= ids[order] > ids[order[fresh]][np.cumsum(fresh) - 1]
            rows = pa.array(text + part.start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(begins << 32 | ends), pa.array(again)],
                ["span", "id", "version", "place", "again"])


def _without(text: str, places: list[int]) -> tuple[str, int]:
    """The text without the words at the places and the white space behind them, and how many
    words went. A place is the first word's number times 2**32, and that behind the last."""
    words = Words([text])
    gone = np.zeros(len(words.begins) + 1, np.int64)
    np.add.at(gone, [p >> 32 for p in places], 1)
    np.add.at(gone, [p & 0xFFFFFFFF for p in places], -1)
    gone = np.cumsum(gone)[:-1] > 0
    stays = np.ones(len(words.data) + 1, np.int64)
    edges = np.append(words.begins, len(words.data))
    for a, b in zip(edges[:-1][gone], edges[1:][gone]):
        stays[a:b] = 0
    return words.data[:-1][stays[:len(words.data) - 1] > 0].tobytes().decode(), int(gone.sum())


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column(1).to_pylist(), np.zeros(batch.num_rows, np.int64)
        for i in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)):
            texts[i], removed[i] = _without(texts[i], batch.column(2)[int(i)].as_py())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed)], ["row", "text", "removed_words"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns, with repeated passages taken out of the text and the number of
    ``removed_words`` behind the other columns.

    The first place of a passage is that with the smallest id, then the earliest in the
    text. Equal rows count as one document, and missing texts stay missing.
    """
    version = F.pmod(F.xxhash64(text_column), F.lit(10_000)).cast("int").alias("version")  # parts rows with one id
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), version, F.col(text_column).alias("text"))
    spans = texts.mapInArrow(_spans, "span bigint, id bigint, version int, place bigint, again boolean")
    # Runs known to repeat need no comparison; a key of their own keeps them from meeting in one task.
    keyed = spans.select(F.when(F.col("again"), F.xxhash64("id", "place")).otherwise(F.col("span")).alias("span"), "again", "id", "version", "place")
    first = F.min(F.when(~F.col("again"), F.col("id"))).over(Window.partitionBy("span"))
    later = keyed.withColumn("first", first).where(F.col("again") | ~F.col("id").eqNullSafe(F.col("first")))
    marked = (kept(later.select("id", "version", "place"), "repeats").groupBy("id", "version").agg(F.collect_set("place").alias("spans"))
              .withColumnsRenamed({"id": "of_id", "version": "of_version"}))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("id"), version, F.col(text_column).alias("text"))
    joined = (rows.join(marked, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
              .select(F.col("row").dropFields(text_column).alias("row"), "text", "spans"))
    row = joined.schema["row"].dataType.simpleString()
    cleaned = joined.mapInArrow(_cleaned, f"row {row}, text string, removed_words bigint")
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return cleaned.select(*columns, "removed_words")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier place has too."""
    return without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
