"""Byte-pair encoding with a lexicon of the corpus's frequent words.

The most frequent words of all texts, with their token ids, are compiled into a minimal
acyclic transducer: words share the states of equal beginnings and of equal endings, and
the numbers on a word's path add up to its place in the table of ids. The file goes to
every executor once, where the Python workers map it into memory together. Words outside
the lexicon are merged exactly, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import kept, table
from pyroframe.llm.tokens import decode, encoded_blocks, tokenizer_file
from pyroframe.llm.wordpieces import Words, spread, text_blocks, word_pieces

LEAST_SHARE = 2e-6  # of all words in the corpus; so there are 500,000 such words at most
LEXICON_BYTES = 48
_shipped: list[tempfile.TemporaryDirectory] = []  # removed when the process ends


def frequent_words(docs: DataFrame, tokenizer: str, text_column: str = "text", least_share: float = LEAST_SHARE) -> list[bytes]:
    """The words that make up at least ``least_share`` of all words in all texts, in byte
    order. Words of over ``LEXICON_BYTES`` bytes are left to the merges."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(tokenizer)
        for batch in batches:
            texts = [pieces.normalized(t or "") for t in batch.column(0).to_pylist()]
            for part in text_blocks(texts):
                forms, solid, which, _ = pieces.words(texts[part])
                counts = np.bincount(which, minlength=len(forms))
                yield pa.RecordBatch.from_arrays([forms, pa.array(counts)], ["word", "n"]).filter(pa.array(solid))

    counted = docs.select(text_column).mapInArrow(count, "word binary, n bigint")
    counted = kept(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where((F.octet_length("word") <= LEXICON_BYTES) & (F.col("n") >= least_share * total))
    return sorted(bytes(r["word"]) for r in frequent.select("word").collect())


class Transducer:
    """A minimal acyclic automaton over sorted words that gives each its ids.

    One array of 32-bit integers holds it: four lengths, then the edges as sorted keys
    ``state * 256 + byte`` with the target and the number to add, the final states, and the
    ids of all words with their bounds.
    """

    def __init__(self, data: np.ndarray):
        edges, states, words, ids = (int(x) for x in data[:4])
        cuts = np.cumsum([4, edges, edges, edges, states, words + 1, ids])
        self.keys, self.targets, self.adds, self.final, self.bounds, self.ids = (data[a:b] for a, b in zip(cuts, cuts[1:]))

    @staticmethod
    def build(words: list[bytes], flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compile sorted distinct words; ``flat[bounds[i]:bounds[i + 1]]`` are the ids of word i."""
        register: dict[tuple, int] = {}
        frozen: list[tuple[bool, list[tuple[int, int]]]] = []
        path: list[tuple[list, list]] = [([False], [])]  # open states: whether final, and edges so far

        def close(depth: int) -> None:
            while len(path) > depth:
                final, edges = path.pop()
                key = (final[0], tuple(edges))
                if key not in register:
                    register[key] = len(frozen)
                    frozen.append((final[0], edges))
                if path:
                    byte = path[-1][1].pop()[0]
                    path[-1][1].append((byte, register[key]))

        last = b""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            close(shared + 1)
            for byte in word[shared:]:
                path[-1][1].append((byte, -1))
                path.append(([False], []))
            path[-1][0][0] = True
            last = word
        close(0)
        below = np.zeros(len(frozen), np.int64)  # words that end at or after a state
        rows = []
        for state, (final, edges) in enumerate(frozen):  # targets come before their sources
            passed = int(final)
            for byte, target in edges:
                rows.append((state * 256 + byte, target, passed))
                passed += int(below[target])
            below[state] = passed
        keys, targets, adds = np.array(rows, np.int64).reshape(-1, 3).T
        parts = [[len(keys), len(frozen), len(words), len(flat)], keys, targets, adds, [f for f, _ in frozen], bounds, flat]
        return np.concatenate([np.asarray(p, np.int64) for p in parts]).astype(np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the table of ids, or -1."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
        state, number = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        live = np.flatnonzero((sizes > 0) & (sizes <= LEXICON_BYTES))
        place = np.full(len(words), -1)
        step = 0
        while len(live) and len(self.keys):
            key = state[live] * 256 + data[offsets[live] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            live, edge, step = live[on], edge[on], step + 1
            state[live], number[live] = self.targets[edge], number[live] + self.adds[edge]
            ends = sizes[live] == step
            whole = live[ends][self.final[state[live[ends]]] > 0]
            place[whole] = number[whole]
            live = live[~ends]
        return place

    def encode(self, words: pa.Array, merge: Callable[[pa.Array], Words]) -> Words:
        """The ids of words: from the table where the lexicon has them, else merged."""
        place = self.find(words)
        known = place >= 0
        fresh, begins = merge(words.filter(pa.array(~known)))
        counts = np.empty(len(words), np.int64)
        counts[known] = np.diff(self.bounds)[place[known]]
        counts[~known] = np.diff(begins)
        starts = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(starts[-1], np.int32)
        flat[spread(starts[:-1][known], counts[known])] = self.ids[spread(self.bounds[place[known]].astype(np.int64), counts[known])]
        flat[spread(starts[:-1][~known], counts[~known])] = fresh
        return flat, starts


@lru_cache(maxsize=2)
def _mapped(name: str) -> Transducer:
    return Transducer(np.memmap(SparkFiles.get(name), np.int32, "r"))


def ship_lexicon(spark: SparkSession, words: list[bytes], tokenizer: str) -> str:
    """Compile a lexicon and hand its file to Spark, which copies it to each executor."""
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    _shipped.append(folder)
    path = Path(folder.name, Path(folder.name).name + ".bin")
    flat, bounds = word_pieces(tokenizer).merge(pa.array(words, pa.binary()))
    Transducer.build(words, flat, bounds).tofile(path)
    spark.sparkContext.addFile(str(path))
    return path.name


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
           least_share: float = LEAST_SHARE) -> DataFrame:
    """The token ids of each row's whole text, as ``token_ids`` beside the row's id.

    A missing or empty text has no ids; repeated rows are encoded each; other columns are
    left out.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias(id_column), F.col(text_column).alias("text"))
    name = ship_lexicon(docs.sparkSession, frequent_words(texts, tokenizer, least_share=least_share), tokenizer)

    def ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, merge = _mapped(name), word_pieces(tokenizer).merge
        for rows, flat, starts in encoded_blocks(batches, tokenizer, lambda words: lexicon.encode(words, merge)):
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([rows, lists], [id_column, "token_ids"])

    return texts.mapInArrow(ids, f"`{id_column}` bigint, token_ids array<int>")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text that they
    decode to."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    encoded = encode(table(spark, folder, "documents"), tokenizer)
    counted = encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), "token_ids")
    return (decode(counted, tokenizer)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))
