"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints
within a few bits of each other are linked, and linked documents form groups.

Finding the links never compares all fingerprints. Equal ones are merged
first, so any number of copies is one row. The 64 bits are then cut into
``max_distance + 2`` blocks: two fingerprints within ``max_distance`` bits
agree on at least two whole blocks, so only those that share such a pair of
blocks meet. Where many meet, they are dealt into sections of bounded size and
each pair of sections is a task's work of its own. There, a table of Hamming
distances to reference fingerprints (pivots) decides: the distances of two
close fingerprints to any pivot differ by ``max_distance`` at most, so pairs
with a larger difference at any pivot are discarded and only the survivors
are compared bit by bit.

Defined results for odd rows: a null or empty text has fingerprint zero and is
linked like any other. A row without ``doc_id`` takes part, and gets the group's
smallest id (null if nobody in the group has one). Repeated rows are copies.
An empty table gives an empty result. Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table, text_values
from basketry.operators.components import connected_components
from basketry.sources.workspace import ensure_checkpoint_dir

HASH_SEED = 42
PIVOTS = 24
# Fingerprints in one section of a crowded meeting place.
SECTION = 1024


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    bit is set if more than half of the shingles' XXH64 hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(HASH_SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in text_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def close_pairs(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``prints`` (unsigned, distinct) within ``max_distance`` bits."""
    pivots = np.random.default_rng(64).integers(0, 2**64, PIVOTS, np.uint64)
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    left, right = [], []
    # Rows are in order of their distance to the first pivot: once no row is
    # close to the one `step` places on, none is close to any further one.
    for step in range(1, len(prints)):
        i = np.flatnonzero(table[step:, 0] - table[:-step, 0] <= max_distance)
        if not len(i):
            break
        i = i[np.abs(table[i + step] - table[i]).max(axis=1) <= max_distance]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_distance]
        left.append(order[i])
        right.append(order[i + step])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the given pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``src``, ``dst``) between distinct values of column ``fingerprint``.

    They connect exactly the fingerprints that chains of pairs within
    ``max_distance`` bits connect; each section sends a star for every group
    it finds, not all of its pairs.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [(m + (1 << 63)) % (1 << 64) - (1 << 63) for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    met = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.pair", "key.shared")
    crowds = (met.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("pair", "shared", F.ceil(F.col("n") / SECTION).cast("int").alias("sections")).checkpoint())
    # Each fingerprint of a section goes to all pairs of sections that include its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("sections")).cast("int")
    dealt = (met.join(crowds, ["pair", "shared"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sections") - 1)))
             .groupBy("pair", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("prints")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for values in batch.column("prints"):
                found = np.sort(values.values.to_numpy())
                root = _forest(len(found), *close_pairs(found.view(np.uint64), max_distance))
                linked = np.flatnonzero(root != np.arange(len(found)))
                src.append(found[root[linked]])
                dst.append(found[linked])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))],
                                                 ["src", "dst"])

    return dealt.select("prints").mapInArrow(run, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents that chains
    of links connect, the document itself included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = links(distinct, max_distance).checkpoint()
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, found).withColumnRenamed("id", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    Rows that share a ``doc_id`` are one document and stay or go together; rows
    without an id always stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
