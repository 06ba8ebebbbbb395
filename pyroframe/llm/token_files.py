"""A compact file of token ids: Huffman-coded, in the order of the documents.

The code comes from the counts of all ids, no codeword is longer than ``LONGEST`` bits, and
codewords are canonical, so their lengths are all that the file keeps of the code. Each
document is a block that can be read alone: its bits, and the bit offsets of every
``STRIDE``-th id, from which a block is decoded at many places together by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.ordering import split_points, with_slice
from pyroframe.llm.tokens import encoded_blocks, tokenizer_file
from pyroframe.llm.wordpieces import spread
from pyroframe.session import fresh_dir

LONGEST = 16
STRIDE = 256
BLOCK_TOKENS = 2_000_000  # coded or decoded at once, to bound memory
END_ID = 2


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The codeword length of each id that occurs, 0 for the others: the least total length
    among codes with no codeword over ``longest`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        weights = np.concatenate([single, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(single))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for alone in reversed(levels):
        singles = int(alone[:taken].sum())
        lengths[used[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """Canonical codewords of given lengths: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(self.lengths.max(initial=0)))
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        room = 1 << (self.longest - self.lengths[ids])
        first = np.cumsum(room) - room
        self.words = np.zeros(len(lengths), np.int64)
        self.words[ids] = first >> (self.longest - self.lengths[ids])
        self.table = np.zeros(1 << self.longest, np.int32)
        self.table[: room.sum()] = np.repeat(ids, room)

    def write(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bits of several blocks of ids, each from a whole byte on: the bytes, where each
        block's begin (one entry more), and every id's bit offset in its block."""
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bits = ends[starts[1:]] - ends[starts[:-1]]
        begins = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
        number = np.diff(starts)
        offsets = ends[:-1] - np.repeat(ends[starts[:-1]], number)
        at = offsets + np.repeat(begins[:-1] * 8, number)
        windows = self.words[ids] << (32 - (at & 7) - sizes)
        sums = np.bincount(at >> 3, windows, begins[-1]).astype(np.int64)
        out = sums >> 24
        for back, shift in ((1, 16), (2, 8), (3, 0)):
            out[back:] += (sums[:-back] >> shift) & 255
        return out.astype(np.uint8), begins, offsets

    def read(self, data: np.ndarray, bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decode runs of ``counts`` ids that begin at the bit offsets ``bits`` of the data."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-counts, kind="stable")
        place, left = (np.cumsum(counts) - counts)[order], counts[order]
        at, out = bits[order].copy(), np.empty(int(counts.sum()), np.int32)
        mask, spare = (1 << self.longest) - 1, 32 - self.longest
        live = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), "left")
        for step, n in enumerate(live):
            here = at[:n]
            ids = self.table[(windows[here >> 3] >> (spare - (here & 7))) & mask]
            out[place[:n] + step] = ids
            at[:n] += self.lengths[ids]
        return out


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The flat numbers of a binary column, and where each row's begin."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data.view(kind), (offsets - offsets[0]).astype(np.int64) // np.dtype(kind).itemsize


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``BLOCK_TOKENS`` tokens each."""
    for batch in batches:
        block = np.cumsum(batch.column("n_tokens").to_numpy()) // BLOCK_TOKENS
        cuts = [0, *(1 + np.flatnonzero(np.diff(block))), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, put ``end_id`` behind it, and write all ids to a new token file.

    The file has folders of ascending document ids, each sorted, with the number of ids
    before each document. A missing text is empty; rows that share an id follow each other.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, starts in encoded_blocks(batches, tokenizer, end_id=end_id):
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(starts)), _binary(ids.astype("<u4"), starts * 4)], ["doc_id", "n_tokens", "ids"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_numbers(batch.column(0), "<u4")[0], minlength=len(total))
            more[:len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    encoded = kept(texts.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary"), "token-ids")
    found = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r["id"] for r in found), default=0), np.int64)
    for r in found:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in _blocks(batches):
            ids, starts = _numbers(batch.column(2), "<u4")
            data, begins, offsets = code.write(ids, starts)
            marks = -(-np.diff(starts) // STRIDE)
            every = spread(np.zeros(len(marks), np.int64), marks) * STRIDE + np.repeat(starts[:-1], marks)
            marked = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(marks)]).astype(np.int32)), pa.array(offsets[every]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], marked, _binary(data, begins)], ["doc_id", "n_tokens", "bit_offsets", "bits"])

    points = split_points(encoded, "doc_id")
    sums = {r["slice"]: r["n"] for r in with_slice(encoded.select("doc_id", "n_tokens"), "doc_id", points).groupBy("slice").agg(F.sum("n_tokens").alias("n")).collect()}
    earlier = np.cumsum([0, *(sums.get(i, 0) for i in range(len(points) + 2))]).tolist()
    coded = with_slice(encoded.mapInArrow(shorten, "doc_id bigint, n_tokens bigint, bit_offsets array<bigint>, bits binary"), "doc_id", points)
    through = Window.partitionBy("slice").orderBy("doc_id", "bits").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.element_at(F.lit(earlier), F.col("slice") + 1) + F.sum("n_tokens").over(through) - F.col("n_tokens")
    (coded.select("slice", "doc_id", start.alias("start"), "n_tokens", "bit_offsets", "bits")
     .write.partitionBy("slice").option("compression", "none").parquet(f"{path}/documents"))
    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``start`` counts the ids before each, ``token_ids``
    holds its ids as little-endian unsigned 32-bit integers."""
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/code").first()["lengths"]), np.uint8)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in _blocks(batches):
            data, begins = _numbers(batch.column(4), "u1")
            tokens, marked = batch.column(2).to_numpy(), batch.column(3)
            marks = marked.value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(marks)), marks)
            bits = marked.flatten().to_numpy() + begins[row] * 8
            last = np.cumsum(marks) - 1
            counts = np.full(len(row), STRIDE)
            counts[last] = tokens - (marks - 1) * STRIDE
            ids = code.read(data, bits, counts).astype("<u4")
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _binary(ids, np.concatenate([[0], np.cumsum(tokens)]) * 4)], ["doc_id", "start", "n_tokens", "token_ids"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, bit_offsets array<bigint>, bits binary"
    blocks = spark.read.schema(schema).parquet(f"{path}/documents").select("doc_id", "start", "n_tokens", "bit_offsets", "bits")
    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to a token file, read it back, and give each document's
    place in it, its number of ids and a checksum of them."""
    path = fresh_dir(spark, "token-file")
    write_tokens(table(spark, folder, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
