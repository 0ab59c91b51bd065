"""Drawing the documents that resemble a target collection most.

Runs of one to three words are counted in hashed buckets, over the whole corpus and over
the whole target. A bucket that is commoner in the target than in the corpus has a positive
gain, and a document weighs as much as the gains of all its runs. Random noise that
only depends on the document's id is added to the weights, so that taking the highest
scores draws documents at random, in proportion to how likely the target is to hold them.

Buckets come from the CRC-32 of each run. A CRC is linear: every byte contributes a
value that depends only on the byte and its distance from the end of the run, and the
length adds a constant. Both stand in tables, so all runs of many documents are hashed
at once by looking up contributions and combining those of each run with
exclusive or. Runs of more than ``BLOCK`` bytes are hashed in blocks, whose values are
then folded from the first to the last.

Texts are read twice, once to count and once to weigh, and never shuffled. What a task
sends are ``BUCKETS`` counts at most, and what goes back to all tasks are ``BUCKETS`` gains.

Defined results for odd rows: a null or empty text, or one without words, has no runs and
weight 0. Repeated rows are counted and scored each time, and equal scores are ranked by
id, smaller first. A row without id is scored as if its id were the word ``null``. An empty
corpus gives an empty result, and an empty target is one without runs. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import by_size, flat_bytes, read_table, text_values
from basketry.operators.ranking import global_positions
from basketry.sources.workspace import ensure_checkpoint_dir

LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
BLOCK = 64
TEXT_BYTES = 1 << 20
# Bytes of runs that are hashed at once.
RUN_BYTES = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Digits, letters and everything beyond ASCII.
IN_WORDS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contribution of each byte at each distance from the end, the constants of lengths, and
    what each byte of a CRC becomes when a whole block follows."""
    constants = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    contributions = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32)
    contributions ^= constants[1:, None]
    # A byte of a CRC acts on what follows as if it had been added to the next text byte.
    followed = np.array([contributions[BLOCK - 1 - place] for place in range(4)])
    return contributions, constants, followed


CONTRIBUTIONS, LENGTHS, FOLLOWED = _crc_tables()


def _block_crcs(text: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of spans of 1 to ``BLOCK`` bytes."""
    if not len(sizes):
        return np.zeros(0, np.uint32)
    stops = np.cumsum(sizes)
    place = np.arange(stops[-1], dtype=np.int32)
    to_end = np.repeat((stops - 1).astype(np.int32), sizes) - place
    letters = text.take(np.repeat((ends - stops).astype(np.int32), sizes) + place)
    values = CONTRIBUTIONS.ravel().take((to_end << 8) + letters)
    return np.bitwise_xor.reduceat(values, stops - sizes) ^ LENGTHS[sizes]


def span_crcs(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every (not empty) span of ``text``."""
    sizes = ends - starts
    blocks = (sizes - 1) // BLOCK
    # What is over at the beginning of a span is its first block.
    crcs = _block_crcs(text, ends - blocks * BLOCK, sizes - blocks * BLOCK)
    for done in range(int(blocks.max(initial=0))):
        longer = np.flatnonzero(blocks > done)
        before = crcs[longer]
        whole = np.full(len(longer), BLOCK)
        after = _block_crcs(text, ends[longer] - (blocks[longer] - done - 1) * BLOCK, whole)
        for place in range(4):
            after ^= FOLLOWED[place][before >> np.uint32(8 * place) & np.uint32(255)]
        crcs[longer] = after
    return crcs


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the number of runs of each text, and its number of words."""
    text, offsets = flat_bytes([t + b" " for t in texts])
    text = LOWER[text]
    inside = IN_WORDS[text]
    closing = np.zeros(len(text), bool)
    closing[1:] = inside[:-1] & ~inside[1:]
    # Each word followed by one space: runs of words are then spans of this text.
    words = np.searchsorted(np.flatnonzero(closing), offsets)
    text = np.where(inside, text, np.uint8(32))[inside | closing]
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    n_words = np.diff(words)
    left = np.repeat(words[1:], n_words) - np.arange(len(ends))
    buckets, owners = [], []
    for length in range(1, LONGEST_RUN + 1):
        first = np.flatnonzero(left >= length)
        begin, end = starts[first], ends[first + length - 1]
        sizes = np.cumsum(end - begin)
        cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, RUN_BYTES))
        buckets += [span_crcs(text, b, e) % np.uint32(BUCKETS)
                    for b, e in zip(np.split(begin, cuts[1:]), np.split(end, cuts[1:]))]
        owners.append(np.maximum(n_words - length + 1, 0))
    return np.concatenate(buckets), np.array(owners), n_words


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = text_values(batch.column("text"))
        for part in by_size(np.fromiter(map(len, texts), np.int64, len(texts)), TEXT_BYTES):
            yield batch.slice(part.start, part.stop - part.start), texts[part]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, texts in _texts(batches):
            counts += np.bincount(word_runs(texts)[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in (docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a weight: the logarithm of how much commoner it is in the target, in thousandths."""
    all_runs, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_runs + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths that depends on the id and the seed only."""
    name = "null" if doc_id is None else doc_id
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs), ``weight`` and ``score`` of every row of ``docs``."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            buckets, owners, n_words = word_runs(texts)
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            stops = np.cumsum(owners).reshape(owners.shape)
            weights = (sums[stops] - sums[stops - owners]).sum(axis=0)
            ids = rows.column("doc_id")
            scores = weights + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n_words, owners.sum(axis=0), weights, scores))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def ranked_draw(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``importance_scores`` with the ``rank`` of each drawn document, null for all others.

    ``percent`` of the documents of ``LEAST_WORDS`` words or more are drawn.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scores = importance_scores(docs, target, seed).checkpoint()
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scores.where(long_enough).count() // 100
    places = global_positions(scores, scores.columns, [long_enough.desc(), F.desc("score"), F.col("doc_id").asc_nulls_last()])
    return places.select(*scores.columns, F.when(F.col("_global") <= drawn, F.col("_global")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` whose ids are drawn because they resemble ``target``."""
    return docs.join(ranked_draw(docs, target, percent, seed).where("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of all ``documents`` for a draw of those that resemble ``benchmark``, and the ranks drawn."""
    return (ranked_draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
