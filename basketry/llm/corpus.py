"""Reading corpus tables and handing their texts to numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null is an empty text."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def flat_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, and the offset where each begins (and the last ends)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices of about ``most`` in total size each, so that a batch
    of long documents needs no more memory than one of short ones. A single
    row larger than ``most`` is a slice of its own."""
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
