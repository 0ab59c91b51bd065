"""Removing repeated passages of words with compressed text indexes.

Every word that stands in a window of 13 words which a document with a smaller id
has too is removed. Words are what stands between ASCII white space, unchanged.
Windows are judged on the documents as they are, not on what is left of them.

Candidates are brought together by ``shared_windows``. There an FM-index is
built over their words for each bucket, and the fragments are streamed through
it: backward search gives for each word how many words up to it occur elsewhere too
(its matching statistic) and the interval of places where they do. Those of 13 words are
repeated windows, and equal ones have the same interval.

Defined results for odd rows: a null text or one of white space has no words. A
row without ``doc_id`` is kept whole and removes nothing from others. Rows that
repeat an id remove nothing from each other. An empty table gives an empty
result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.llm.fm_index import FMIndex
from basketry.llm.shared_windows import MIX, Windows, ranges, span_hashes, without_shared_windows

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def split_words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    word = np.concatenate([[False], ~WHITE[text], [False]])
    inner = offsets[(offsets > 0) & (offsets < len(text))]
    # Where two documents touch, a word ends and another begins.
    opens, closes = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    opens[inner], closes[inner] = word[inner + 1], word[inner]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, span_hashes(MIX[text], starts, ends), np.searchsorted(starts, offsets)


def equal_passages(length: int):
    """A matcher for windows of ``length`` words."""
    def match(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        _, _, codes, begins = split_words(text, offsets)
        words = np.unique(codes, return_inverse=True)[1] + 1
        starts = ranges(begins[:-1], np.diff(begins) - length + 1)
        matched, places = FMIndex(words, length).matching_statistics(words, starts + length, length)
        # All other windows are like none.
        return np.where(matched == length, places, len(words) + 1 + np.arange(len(starts)))
    return match


def without_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` of every document, units being words."""
    run = 1 << max(0, (length // 3).bit_length() - 1)
    return without_shared_windows(docs, Windows(split_words, equal_passages(length), length, run), b" ")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words of earlier ones."""
    left = without_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
