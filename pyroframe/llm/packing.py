"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut. Of the pieces only the number of each length is
needed to plan: taking lengths from long to short, pieces join the emptiest sequences that
exist so far, a whole group of equal sequences at a time, or else begin new ones. The plan
has a few thousand patterns at most, whatever the number of documents; each piece finds
its place in it by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pyroframe.llm.files import kept, table
from pyroframe.llm.tokens import encoded_blocks, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 2
SPREAD = 256  # parts in which the pieces of one length are counted and ranked


def pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids and its end id, cut into pieces of ``size`` ids and a rest.

    ``start`` counts the document's ids before the piece, ``token_ids`` holds the piece as
    little-endian unsigned 32-bit integers. A missing text is empty: its piece is the end id.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, starts in encoded_blocks(batches, tokenizer, end_id=end_id):
            tokens = np.diff(starts)
            number = -(-tokens // size)
            row = np.repeat(np.arange(len(tokens)), number)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * size
            length = np.minimum(size, tokens[row] - start)
            offsets = np.append(starts[row] + start, len(ids)).astype(np.int32) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array(row)), pa.array(start), pa.array(length), pa.array(tokens[row]), binary],
                [id_column, "start", "length", "doc_tokens", "token_ids"])

    texts = docs.select(F.col(id_column).cast("bigint").alias(id_column), F.col(text_column))
    return texts.mapInArrow(cut, f"`{id_column}` bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary")


@dataclass
class Pattern:
    """``count`` equal sequences, and the lengths that each holds, longest first."""

    count: int
    lengths: list[int] = field(default_factory=list)


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that hold every length of the histogram as often as it occurs."""
    patterns: list[Pattern] = []
    open_: list[tuple[int, int]] = []  # filled so far, pattern
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            filled, which = open_[0] if open_ else (size, -1)
            if filled + length > size:
                patterns.append(Pattern(left, [length]))
                heapq.heappush(open_, (length, len(patterns) - 1))
                break
            heapq.heappop(open_)
            pattern = patterns[which]
            if pattern.count > left:
                patterns.append(Pattern(pattern.count - left, pattern.lengths.copy()))
                heapq.heappush(open_, (filled, len(patterns) - 1))
                pattern.count = left
            pattern.lengths.append(length)
            left -= pattern.count
            heapq.heappush(open_, (filled + length, which))
    return patterns


def places(patterns: list[Pattern], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: the pieces of a length
    from that rank on lie in sequences from that one on, until the next row."""
    rows, used, sequence = [], dict.fromkeys(range(size + 1), 0), 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += pattern.count
            offset += length
        sequence += pattern.count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(rows: DataFrame, size: int = SEQUENCE_TOKENS, length_column: str = "length") -> DataFrame:
    """The rows with the ``sequence_id`` and the ``offset`` where each lies.

    Lengths are between 1 and ``size``. Offsets in a sequence run gapless from 0. The rows
    are read three times, so give rows that are stored. Which of the pieces of one length
    goes where is arbitrary.
    """
    spark = rows.sparkSession
    histogram = {r[0]: r[1] for r in rows.groupBy(length_column).count().collect()}
    table_ = spark.sparkContext.broadcast(places(plan(histogram, size), size))
    part = F.pmod(F.xxhash64(*[c for c, kind in rows.dtypes if kind == "bigint"]), F.lit(SPREAD)).alias("part")
    parts = rows.groupBy(F.col(length_column).alias("of_length"), part).count()
    before = Window.partitionBy("of_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of_length", F.col("part").alias("of_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy(length_column, "part").orderBy(length_column)
    ranked = (rows.withColumn("part", part).withColumn("rank", F.row_number().over(own))
              .join(parts, (F.col(length_column) == F.col("of_length")) & (F.col("part") == F.col("of_part")))
              .select(*rows.columns, (F.col("earlier") + F.col("rank") - 1).alias("sequence_id")))

    names, of = rows.columns, rows.columns.index(length_column)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places_ = table_.value
        keys = (places_[:, 0] << 48) + places_[:, 1]
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            length = batch.column(of).to_numpy()
            row = places_[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*names, "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(placed, StructType([*rows.schema.fields, *added]))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every document with a checksum of their ids, and where each is packed."""
    cut = pieces(table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    digests = cut.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens")
    return pack(kept(digests, "pieces"))
