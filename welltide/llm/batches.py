"""Helpers shared by the operators that run Python over Arrow batches."""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256,
                  size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and, unless a row alone is larger, ``size``
    bytes, so that the objects made for one batch stay small."""
    for batch in batches:
        open_ = [batch.slice(at, rows) for at in reversed(range(0, batch.num_rows, rows))]
        while open_:
            part = open_.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                open_ += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings; null becomes the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8; null becomes the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def list_column(values: pa.Array, offsets) -> pa.ListArray:
    """A list column from flat values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(arrays: tuple[np.ndarray, ...]) -> bytes:
    """Arrays as one compressed value, for an exchange between tasks."""
    return zstandard.compress(pickle.dumps(arrays, 5), 1)


def unpack(data: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(data))


def batch_of(names: list[str], kinds: list[pa.DataType], columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def load_tokenizer(tokenizer_file: str):
    """The tokenizer of a ``tokenizers`` file, without truncation or padding. Spark keeps every core
    busy with a task, where the library's own threads would only wait for each other."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
