"""Hashed words, and fitting models to labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.corpus import by_size, flat_bytes, text_values
from basketry.llm.shared_windows import MIX, span_hashes

BLOCK_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Of each byte: 0 white space, 1 letters, digits and all beyond ASCII, 2 other signs.
KINDS = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.int8)


def hashed_words(text: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = KINDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in lower case, and where documents begin among them.

    A word is a run of bytes of one kind other than 0 within a document.
    """
    kind = kinds[text]
    new = np.ones(len(text), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(text)]] = True
    cuts = np.append(np.flatnonzero(new), len(text))
    word = kind[cuts[:-1]] > 0 if len(text) else np.zeros(0, bool)
    starts, ends = cuts[:-1][word], cuts[1:][word]
    return span_hashes(MIX[LOWER[text]], starts, ends), np.searchsorted(starts, offsets)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of documents with their bytes and offsets, about 1 MB at a time."""
    for batch in batches:
        texts = text_values(batch.column("text"))
        for part in by_size(np.fromiter(map(len, texts), np.int64, len(texts)), BLOCK_BYTES):
            yield batch.slice(part.start, part.stop - part.start), *flat_bytes(texts[part])


def document_features(docs: DataFrame, features: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``features`` (an array of floats) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in text_blocks(batches):
            values = features(text, offsets).astype(np.float32)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, features array<float>")


def remainder(divisor: int):
    """The CRC-32 of ``doc_id`` as text, modulo ``divisor``: decides which labels are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def training_sample(features: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (0 or 1) of about ``most`` labelled documents, chosen by a hash of their id."""
    known = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label")))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = features.join(chosen, "doc_id").select("features", "label").toArrow()
    if not len(rows):
        return np.zeros((0, 1)), np.zeros(0)
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
    return x, rows["label"].to_numpy().astype(np.float64)


def scored(features: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(x))], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")
