"""Token ids of text columns, in order, and the texts of token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pyroframe.llm.wordpieces import Words, spread, text_blocks, word_pieces


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_blocks(batches: Iterable[pa.RecordBatch], tokenizer: str,
                   known: Callable[[pa.Array], Words] | None = None, end_id: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For blocks of (id, text) rows: the row ids, the flat token ids of their texts, and
    where each text's begin (one entry more than rows). ``end_id`` is put behind each text."""
    pieces = word_pieces(tokenizer)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in text_blocks(texts):
            ids, starts = pieces.encode(texts[part], known)
            if end_id is not None:
                shifted = starts + np.arange(len(starts))
                ended = np.full(len(ids) + len(starts) - 1, end_id, np.int32)
                ended[spread(shifted[:-1], np.diff(starts))] = ids
                ids, starts = ended, shifted
            yield batch.column(0).slice(part.start, part.stop - part.start), ids, starts


def decode(encoded: DataFrame, tokenizer: str, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """The rows with the text of their token ids, special tokens included, in place of the
    ids. No ids, or none recorded, give the empty text."""
    others = [c for c in encoded.columns if c not in (ids_column, text_column)]

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(word_pieces(tokenizer).token_bytes, pa.binary())
        for batch in batches:
            lists = batch.column(len(others))
            begins = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            taken = tokens.take(lists.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:taken.offset + len(taken) + 1]
            raw = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends[begins].astype(np.int32)), taken.buffers()[2]])
            try:
                column = raw.cast(pa.string())
            except pa.ArrowInvalid:  # ids that no text gives can end inside a character
                column = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*others, text_column])

    rows = encoded.select(*[F.col(f"`{c}`") for c in [*others, ids_column]])
    return rows.mapInArrow(texts, StructType([*rows.schema.fields[:-1], StructField(text_column, StringType())]))
