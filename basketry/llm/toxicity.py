"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of word pairs are learnt, one from toxic and one from ordinary documents. A pair
counts by how many different words stand before it, so a passage copied a thousand
times counts once. From each count a discount is taken, and what it frees backs off to how
many different words the class has before the second word. That is discounted in turn and backs off to
counts over the whole corpus, which both models share. An expression that is rare in a
class is thus judged by its words, and a rare word by how common it is everywhere.

A text's evidence is the difference of its log-likelihoods under both models for
each word, over the whole text and over its worst passages of several lengths. A
logistic model weighs these. It is fitted to labelled documents that the word models have not seen.

The classes are learnt from a sample of about ``SAMPLE`` labelled documents, whose ids are few
enough to send to all tasks, so no text is shuffled to its label. The shared counts cover all documents.

Defined results for odd rows: a null or empty text has no evidence and gets the
score that belongs to it. Without any usable label all scores are 0. Labels that
are null or neither 0 nor 1 are not used. Repeated rows score alike, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.llm.labelled import KINDS, document_features, hashed_words, remainder, scored, text_blocks, training_sample
from basketry.llm.shared_windows import ODD
from basketry.sources.workspace import ensure_checkpoint_dir

SAMPLE = 10_000
# One labelled document in so many is kept from the word models, to fit the logistic model to.
CALIBRATION = 4
# Chosen by held-out accuracy: smaller discounts take words and pairs for toxic that happened to be in one document.
WORD_DISCOUNT, PAIR_DISCOUNT = 2.0, 3.0
PASSAGES = (1, 4, 16)
# Letters and digits only; other signs separate words.
LETTERS = np.where(KINDS == 1, 1, 0).astype(np.int8)


def words_with_previous(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word and of the one before it (0 at the start of a text), and where texts begin among them."""
    codes, begins = hashed_words(text, offsets, LETTERS)
    previous = np.concatenate([np.zeros(1, np.uint64), codes[:-1]])[:len(codes)]
    previous[begins[:-1][begins[:-1] < len(codes)]] = 0
    return codes, previous, begins


def pair_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``previous``, ``word`` and in how many contexts ordinary (``n0``) and toxic (``n1``) documents of ``sample`` have them."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in text_blocks(batches):
            codes, previous, begins = words_with_previous(text, offsets)
            before = np.concatenate([np.zeros(1, np.uint64), previous[:-1]])[:len(codes)]
            before[previous == 0] = 0
            yield pa.RecordBatch.from_pydict({
                "toxic": np.repeat(rows.column("toxic").to_numpy(), np.diff(begins)),
                "before": (before >> np.uint64(33)).astype(np.int32), "previous": previous.view(np.int64), "word": codes.view(np.int64)})

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("text", "toxic")
    return (texts.mapInArrow(contexts, "toxic int, before int, previous long, word long").distinct()
            .groupBy("previous", "word").agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")))


def shared_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many different words stand before each of the (sorted) ``words``, added up over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), np.int64)
        for _, text, offsets in text_blocks(batches):
            codes, previous, begins = words_with_previous(text, offsets)
            owner = np.repeat(np.arange(1, len(begins), dtype=np.uint64), np.diff(begins))
            first = np.unique((previous * ODD ^ codes) * ODD + owner, return_index=True)[1]
            place, known = find(words, codes[first])
            counts += np.bincount(place[known], minlength=len(words))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": used, "n": counts[used]})

    table = (docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(words))
    counts[table["place"].to_numpy()] = table["n"].to_numpy()
    return counts


def find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return place, keys[place] == values


@dataclass(frozen=True)
class Evidence:
    """Log-likelihoods in toxic documents minus those in ordinary ones.

    A word counts ``own`` after an unusual word, plus what that one has as ``context``. Usual pairs have a value for both.
    """

    words: np.ndarray
    own: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    together: np.ndarray

    def of(self, codes: np.ndarray, previous: np.ndarray) -> np.ndarray:
        place, known = find(self.words, codes)
        before, seen = find(self.words, previous)
        pair, usual = find(self.pairs, previous * ODD ^ codes)
        backed_off = self.own[place] + np.where(seen, self.context[before], 0) if len(self.words) else np.zeros(len(codes))
        return np.where(usual, self.together[pair] if len(self.pairs) else 0, np.where(known, backed_off, 0))


def learn_evidence(docs: DataFrame, sample: DataFrame) -> Evidence:
    """Both Kneser-Ney models, from the documents that ``sample`` (``doc_id``, ``toxic``) labels."""
    pairs = pair_counts(docs, sample).checkpoint()
    classes = ("0", "1")
    as_word = pairs.groupBy("word").agg(*[F.count_if(F.col("n" + c) > 0).alias("contexts" + c) for c in classes])
    as_previous = pairs.groupBy(F.col("previous").alias("word")).agg(
        *[F.sum("n" + c).alias("all" + c) for c in classes],
        *[F.sum(F.greatest(F.col("n" + c) - PAIR_DISCOUNT, F.lit(0.0))).alias("kept" + c) for c in classes])
    table = as_word.join(as_previous, "word", "full").fillna(0).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words = words[order]

    def column(name: str) -> np.ndarray:
        return np.array([table[name + c].to_numpy()[order] for c in classes], np.float64)

    everywhere = shared_counts(docs, words) + 0.5
    contexts, total, kept = column("contexts"), column("all"), column("kept")
    own = np.maximum(contexts - WORD_DISCOUNT, 0)
    all_contexts = np.maximum(contexts.sum(axis=1, keepdims=True), 1)
    single = own / all_contexts + np.maximum(1 - own.sum(axis=1, keepdims=True) / all_contexts, 1e-9) * everywhere / everywhere.sum()
    freed = np.where(total > 0, 1 - kept / np.maximum(total, 1), 1)

    usual = pairs.where(F.greatest("n0", "n1") > PAIR_DISCOUNT).toArrow()
    previous, word = (usual[c].to_numpy().view(np.uint64) for c in ("previous", "word"))
    first, second = find(words, previous)[0], find(words, word)[0]
    counts = np.array([usual["n" + c].to_numpy() for c in classes], np.float64)
    likely = np.maximum(counts - PAIR_DISCOUNT, 0) / np.maximum(total[:, first], 1) + freed[:, first] * single[:, second]
    keys = previous * ODD ^ word
    by_key = np.argsort(keys)

    def difference(likelihoods: np.ndarray) -> np.ndarray:
        return (np.log(likelihoods[1]) - np.log(likelihoods[0])).astype(np.float32)

    return Evidence(words, difference(single), difference(freed), keys[by_key], difference(likely)[by_key])


def passage_scores(evidence: Evidence) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from texts to their evidence for each word: overall, and in the worst passages."""

    def features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        codes, previous, begins = words_with_previous(text, offsets)
        sums = np.concatenate([[0], np.cumsum(evidence.of(codes, previous), dtype=np.float64)])
        sizes, full = np.diff(begins), np.flatnonzero(np.diff(begins))
        out = np.zeros((len(sizes), 1 + len(PASSAGES)))
        out[full, 0] = (sums[begins[full + 1]] - sums[begins[full]]) / sizes[full]
        ends = np.repeat(begins[1:], sizes)
        for i, length in enumerate(PASSAGES):
            # A passage at the end of a document is shorter, but weighed as a whole one.
            stop = np.minimum(np.arange(len(codes)) + length, ends)
            if len(full):
                out[full, i + 1] = np.maximum.reduceat((sums[stop] - sums[:-1]) / length, begins[full])
        return out

    return features


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> Callable[[np.ndarray], np.ndarray]:
    """A function from features to probabilities, fitted by Newton steps."""
    if not len(y):
        return lambda rows: np.zeros(len(rows))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    rows = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights)), slope)
    return lambda new: 1 / (1 + np.exp(-np.clip((new - mean) / scale @ weights[:-1] + weights[-1], -30, 30)))


def labelled_sample(labels: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and ``toxic`` of about ``most`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, learnt from ``labels`` (``doc_id``, ``toxic``)."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labelled_sample(labels, sample).checkpoint()
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CALIBRATION)) == 0
    evidence = learn_evidence(docs, chosen.where(~held_back))
    features = document_features(docs, passage_scores(evidence)).checkpoint()
    return scored(features, fit_logistic(*training_sample(features, F.broadcast(chosen.where(held_back)), "toxic", sample)))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of ``documents``. Labels of a quarter of the ids are held out."""
    labels = read_table(spark, folder, "labels").where(remainder(4) != 2)
    scores = toxicity_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
