"""Removing repeated byte strings with suffix arrays.

Every byte that stands in a string of 50 bytes which a document with a smaller id
has too is removed. Strings are judged on the documents as they are, not on
what is left of them, and never cross from one document to the next.

Candidates are brought together by ``shared_windows``; there their suffixes are
sorted in two stages and strings are equal where neighbours in that order have
a long enough common prefix.

Defined results for odd rows: a null or empty text has no bytes. A row without
``doc_id`` is kept whole and removes nothing from others. Rows that repeat an id
are one document in the sense that they remove nothing from each other. An
empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.llm.shared_windows import MIX, Windows, ranges, without_shared_windows
from basketry.llm.suffix_array import common_with_previous, suffix_order


def split_bytes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(text))
    return places, places + 1, MIX[text], offsets


def equal_strings(length: int):
    """A matcher for strings of ``length`` bytes."""
    def match(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
        wanted = np.zeros(len(text), bool)
        wanted[starts] = True
        order = suffix_order(text, wanted, length)
        number = np.zeros(len(text), np.int64)
        number[order] = np.cumsum(~common_with_previous(text, order, length)) - 1
        return number[starts]
    return match


def without_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` of every document, units being bytes."""
    run = 1 << max(0, (length // 3).bit_length() - 1)
    return without_shared_windows(docs, Windows(split_bytes, equal_strings(length), length, run), b"")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes of earlier ones."""
    left = without_repeated_strings(read_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
