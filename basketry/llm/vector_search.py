"""Exact nearest neighbours by inner product with pivot tables.

Vectors are scaled to whole numbers, so scores are exact. For every vector the
distances to a few reference vectors (pivots) are computed once. Candidates
near the same pivot form cells, and a table keeps the smallest and largest
distance of each cell to every pivot. By the triangle inequality these bound a
query's distance to the whole cell from below, and with the lengths that bounds
all its inner products there from above. Each query visits the cells in the
order of that bound, until the next one is below the k-th best score found:
nothing left can enter the result. Queries that visit the same cell are scored
by one matrix product.

The work is a grid: blocks of queries against parts of the candidates, one task
for each pair. A task holds its queries, whose number is bounded, and
candidates stream past them, so that the best scores found so far hold for all
that follow. Nothing is broadcast but the pivots. Where the vectors have no
clusters, bounds exclude little and the products grow with queries times
candidates.

Defined results for odd rows: vectors that are null or hold null or
non-finite components take no part; neither do rows without id. Vectors of
different lengths are compared as if the shorter one ended in zeros, so an
empty one scores zero with all. An id has one
result and is found once by each query, however many rows it has; if their vectors
differ, the pair of vectors that scores best counts. No query finds its own id.
Ties go to the smaller id. An empty table gives an empty result, and other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table

PIVOTS = 16
# Candidates in a cell, and queries that visit cells together.
CELL = 512
TOGETHER = 2048
# Numbers that a task holds at once of its queries, and of the candidates.
NUMBERS = 2 ** 22
# Pairs of vectors that are worth a task of their own.
PAIRS = 2 ** 26


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the floor of ``scale`` times each component, of the rows that take part."""
    v = F.col(vector_column).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(sound)
            .select("id", F.transform("v", lambda x: F.floor(x * F.lit(float(scale)))).alias("v")))


def _matrix(rows: pa.ListArray, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(rows), width), kind)
    sizes = rows.value_lengths().to_numpy()
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


class NearestSoFar:
    """The ``k`` best candidates with different ids of each query, among those added so far.

    ``scores`` and ``found`` have a row for each query, best first; places not yet taken score minus infinity.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.pivots, self.k = ids, queries, pivots, k
        self.to_pivot, self.lengths = self._table(queries)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def _table(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances to the pivots, and squared lengths."""
        x = vectors.astype(float)
        lengths = (x * x).sum(1)
        squares = lengths[:, None] + (self.pivots * self.pivots).sum(1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0)), lengths

    def add(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        to_pivot, lengths = self._table(candidates)
        order = np.lexsort((to_pivot.min(1), to_pivot.argmin(1)))
        parts = np.array_split(order, -(-len(order) // CELL))
        cells = [(ids[p], candidates[p], len(p) - len(np.unique(ids[p]))) for p in parts]
        low, high = (np.array([f(to_pivot[p], axis=0) for p in parts]) for f in (np.min, np.max))
        longest = np.array([lengths[p].max() for p in parts])
        for start in range(0, len(self.ids), TOGETHER):
            rows = np.arange(start, min(start + TOGETHER, len(self.ids)))
            own = self.to_pivot[rows, None]
            apart = np.maximum(np.maximum(low - own, own - high).max(2), 0)
            sizes = longest + self.lengths[rows, None]
            # A little more than the bound, as distances are rounded.
            self._visit(rows, cells, (sizes - apart * apart) / 2 + 1 + 1e-13 * sizes)

    def _visit(self, rows: np.ndarray, cells: list[tuple[np.ndarray, np.ndarray, int]], bound: np.ndarray) -> None:
        order, better = np.argsort(-bound, axis=1), []
        for turn in order.T:
            waiting = bound[np.arange(len(rows)), turn] >= self.scores[rows, -1]
            if not waiting.any():
                break
            better += [self._in_cell(rows[waiting & (turn == c)], *cells[c]) for c in np.unique(turn[waiting])]
            # Sorting in a few pairs costs more than it saves.
            if 2 * sum(len(q) for q, _, _ in better) >= self.k * len(rows):
                self._merge(better)
                better = []
        if better:
            self._merge(better)

    def _in_cell(self, rows: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 repeated: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, candidate ids and scores of the pairs that may enter the result."""
        scores = self.queries[rows] @ candidates.T
        least = self.scores[rows, -1].astype(scores.dtype)
        # So many rows have k different ids besides the query's own.
        enough = self.k + 1 + repeated
        if enough <= len(ids) and least.min() == -np.inf:
            least = np.maximum(least, np.partition(scores, -enough, axis=1)[:, -enough])
        at = np.flatnonzero(scores >= least[:, None])
        row, column = np.divmod(at, len(ids))
        q, c, s = rows[row], ids[column], scores.ravel()[at].astype(float)
        enters = (c != self.ids[q]) & ((s > self.scores[q, -1]) | (c < self.found[q, -1]))
        return q[enters], c[enters], s[enters]

    def _merge(self, better: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        q, ids, scores = (np.concatenate(x) for x in zip(*better))
        changed = np.unique(q)
        q = np.append(q, np.repeat(changed, self.k))
        ids, scores = np.append(ids, self.found[changed]), np.append(scores, self.scores[changed])
        # The best row of each id, then the best ids of each query.
        order = np.lexsort((-scores, ids, q))
        order = order[(scores > -np.inf)[order]]
        q, ids, scores = q[order], ids[order], scores[order]
        first = np.append(True, (q[1:] != q[:-1]) | (ids[1:] != ids[:-1]))[:len(q)]
        q, ids, scores = q[first], ids[first], scores[first]
        order = np.lexsort((ids, -scores, q))
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < self.k
        q, ids, scores, place = q[kept], ids[order][kept], scores[order][kept], place[kept]
        self.found[q, place], self.scores[q, place] = ids, scores

    def result(self) -> pa.Table:
        """The best score of each pair of ids."""
        q, place = np.nonzero(self.scores > -np.inf)
        names = ["query_id", "vec_id", "score"]
        pairs = pa.table([self.ids[q], self.found[q, place], self.scores[q, place].astype(np.int64)], names)
        return pairs.group_by(names[:2]).aggregate([("score", "max")]).rename_columns(names)


def _grid(n_queries: int, n: int, width: int, k: int, tasks: int) -> tuple[int, int]:
    """Numbers of query blocks and of candidate parts.

    Every query block gets a copy of all candidates, and every candidate part gives k results for all queries;
    the numbers are chosen to keep both small together.
    """
    pieces = min(tasks, -(-n_queries * n // PAIRS)) or 1
    # A result takes about the space of ten components.
    blocks = round(math.sqrt(pieces * 10 * k * n_queries / (max(n, 1) * max(width, 1))))
    blocks = min(max(blocks, -(-n_queries * (width + k) // NUMBERS), 1), max(n_queries, 1))
    return blocks, -(-pieces // blocks)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have columns ``id`` and ``v`` (arrays of whole numbers).
    """
    queries, candidates = queries.select("id", "v"), candidates.select("id", "v")
    sizes = [F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0)),
             F.coalesce(F.max(F.array_max(F.transform("v", F.abs))), F.lit(0))]
    (n_queries, *of_queries), (n, *of_candidates) = queries.agg(*sizes).first(), candidates.agg(*sizes).first()
    width, reach = map(max, of_queries, of_candidates)
    if width * reach ** 2 >= 2 ** 52:
        raise ValueError("components are too large for exact scores")
    pivot_rows = [r.v for r in candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    query_blocks, parts = _grid(n_queries, n, width, k,
                                int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Single precision holds whole numbers up to 2 ** 24.
    kind = np.float32 if width * reach ** 2 < 2 ** 24 else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = np.zeros((len(pivot_rows), width))
        for i, row in enumerate(pivot_rows):
            pivots[i, :len(row)] = row
        ids, vectors, best = [], [], None
        for batch in batches:
            n_own = batch["candidate"].false_count
            if n_own:
                ids.append(batch["id"][:n_own].to_numpy())
                vectors.append(_matrix(batch["v"][:n_own], width, kind))
            if not ids:
                return
            step = max(NUMBERS // max(width, 1), CELL)
            for start in range(n_own, len(batch), step):
                best = best or NearestSoFar(np.concatenate(ids), np.concatenate(vectors), pivots, k)
                some = batch[start:start + step]
                best.add(some["id"].to_numpy(), _matrix(some["v"], width, kind))
        if best:
            yield from best.result().to_batches()

    def dealt(rows: DataFrame, candidate: bool) -> DataFrame:
        """Rows with the number of each task that needs them; all rows of an id go the same way."""
        def own(n_own: int):
            return F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n_own)).cast("int")

        first, last, step = ((own(parts), own(parts) + (query_blocks - 1) * parts, parts) if candidate else
                             (own(query_blocks) * parts, own(query_blocks) * parts + parts - 1, 1))
        small = F.col("v").cast("array<short>" if reach < 2 ** 15 else "array<int>")
        return rows.select("id", small.alias("v")).distinct().select(
            "id", "v", F.lit(candidate).alias("candidate"), F.explode(F.sequence(first, last, F.lit(step))).alias("task"))

    # A task's queries come first.
    best = (dealt(queries, False).unionByName(dealt(candidates, True)).repartitionById(query_blocks * parts, "task")
            .sortWithinPartitions("candidate").mapInArrow(run, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth one."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    return top_k(vectors.where(F.col("id") % 20 == 0), vectors, 20)
