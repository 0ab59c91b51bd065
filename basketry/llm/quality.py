"""A quality classifier on random-indexing word vectors.

Every word has a random index vector that follows from its hash: two places with
a sign each. A word's own vector is the sum of its neighbours' index vectors over
the whole corpus, scaled to length one, so words used alike have vectors alike.
A document is the mean of its words' vectors, joined by the mean product of
neighbouring ones, which shows lists, debris and repetition. A network of two
layers turns that into a probability; its temperature is set on labelled
documents that it was not trained on.

Word vectors are kept for a fixed number of hashed words, so the model does not
grow with the corpus. The network is fitted to about ``SAMPLE`` labelled documents.

Defined results for odd rows: a null or empty text has a vector of zeros and gets
the score that belongs to it. Without any usable label all scores are 0.5.
Labels that are null or neither 0 nor 1 are not used; of several labels of one
document the highest counts. Repeated rows score alike, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.llm.labelled import document_features, hashed_words, remainder, scored, text_blocks, training_sample
from basketry.sources.workspace import ensure_checkpoint_dir

WORDS = 1 << 14
SIZE = 24
SLICES = 64
SAMPLE = 20_000


def _index_vectors(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places of each word's index vector, with their signs."""
    return [((codes >> np.uint64(20 + 8 * i)) % np.uint64(SIZE), 1.0 - 2.0 * (codes >> np.uint64(50 + i) & np.uint64(1)))
            for i in range(2)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length one for each hashed word, from all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(WORDS * SIZE)
        for _, text, offsets in text_blocks(batches):
            codes, begins = hashed_words(text, offsets)
            inside = np.ones(max(0, len(codes) - 1), bool)
            edges = begins[(begins > 0) & (begins < len(codes))]
            inside[edges - 1] = False
            left = np.flatnonzero(inside)
            rows = (codes % np.uint64(WORDS)) * np.uint64(SIZE)
            for place, sign in _index_vectors(codes):
                for own, other in ((left, left + 1), (left + 1, left)):
                    sums += np.bincount((rows[own] + place[other]).astype(np.int64), sign[other], WORDS * SIZE)
        yield pa.RecordBatch.from_pydict({"slice": np.arange(SLICES), "sums": list(sums.reshape(SLICES, -1))})

    def add(table: pa.Table) -> pa.Table:
        total = table["sums"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(axis=0)
        return pa.table({"slice": table["slice"][:1], "sums": [total]})

    parts = (docs.select(F.col("text").cast("string")).mapInArrow(count, "slice long, sums array<double>")
             .groupBy("slice").applyInArrow(add, "slice long, sums array<double>").collect())
    vectors = np.zeros((SLICES, WORDS * SIZE // SLICES))
    for row in parts:
        vectors[row["slice"]] = row["sums"]
    vectors = vectors.reshape(WORDS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from texts to the means of their word vectors and of neighbours' products."""

    def features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        codes, begins = hashed_words(text, offsets)
        words = vectors[(codes % np.uint64(WORDS)).astype(np.int64)]
        both = np.concatenate([words, words * np.concatenate([words[1:], words[:1]])], axis=1)
        out, full = np.zeros((len(offsets) - 1, 2 * SIZE)), np.flatnonzero(np.diff(begins))
        if len(full):
            out[full] = np.add.reduceat(both, begins[full], axis=0) / np.diff(begins)[full, None]
        return out

    return features


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40) -> Callable[[np.ndarray], np.ndarray]:
    """A function from features to probabilities, fitted with Adam on minibatches.

    Every fifth row is left out of the training and sets the temperature.
    """
    if not len(y):
        return lambda rows: np.full(len(rows), 0.5)
    random = np.random.default_rng(0)
    order = random.permutation(len(y))
    x, y = x[order], y[order]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    aside = np.arange(len(y)) % 5 == 4
    inputs, targets = (x[~aside] - mean) / scale, y[~aside]
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, batch = 0, 256
    for _ in range(epochs * max(1, 4000 // len(targets))):
        for rows in np.array_split(random.permutation(len(targets)), max(1, len(targets) // batch)):
            a, b, c, d = weights
            layer = np.tanh(inputs[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(layer @ c + d, -30, 30))) - targets[rows]) / len(rows)
            back = error[:, None] * c * (1 - layer ** 2)
            slopes = [inputs[rows].T @ back + 1e-4 * a, back.sum(axis=0), layer.T @ error + 1e-4 * c, error.sum(keepdims=True)]
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def logits(rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - mean) / scale @ weights[0] + weights[1]) @ weights[2] + weights[3]

    temperature = 1.0
    if aside.any():
        held, temperatures = logits(x[aside]), np.geomspace(0.5, 8, 40)
        loss = [np.logaddexp(0, (1 - 2 * y[aside]) * held / t).mean() for t in temperatures]
        temperature = float(temperatures[int(np.argmin(loss))])
    return lambda rows: 1 / (1 + np.exp(-np.clip(logits(rows) / temperature, -30, 30)))


def _trained(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Features of ``docs``, word vectors and the network fitted to the labelled ones."""
    ensure_checkpoint_dir(docs.sparkSession)
    vectors = word_vectors(docs)
    features = document_features(docs, pooled(vectors)).checkpoint()
    return features, vectors, train_network(*training_sample(features, labels, "quality", sample))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, learnt from ``labels`` (``doc_id``, ``quality``)."""
    features, _, network = _trained(docs, labels, sample)
    return scored(features, network)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more. Texts stay where they are read."""
    _, vectors, network = _trained(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = pooled(vectors)
        for rows, text, offsets in text_blocks(batches):
            # Single precision, as the stored features that the network was fitted to.
            values = features(text, offsets).astype(np.float32).astype(np.float64)
            yield rows.filter(pa.array(network(values) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of ``documents``. Labels of a third of the ids are held out."""
    labels = read_table(spark, folder, "labels").where(remainder(3) != 1)
    scores = quality_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
