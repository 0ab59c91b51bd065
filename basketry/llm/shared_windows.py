"""Finding windows that documents share, whatever the size of the corpus.

A window is a fixed number of consecutive units (bytes or words) of a document.
To learn which windows also occur in an earlier document, equal windows must
meet, but a corpus has as many windows as units. They meet at anchors: every
window names the least of the hashes of its short runs of units, and equal
windows name the same. Neighbouring windows mostly name the same anchor and
travel together as one fragment of text.

1. Documents are packed into groups of a few MB, and their anchors found.
2. The groups send the hashes of their anchors; those of several documents are
   sent back.
3. The groups send each distinct fragment with such an anchor once, with the
   smallest and largest id of the documents that have it.
4. Where fragments with the same anchors meet, an index of their text (a
   matcher, see ``exact_dedup`` and ``passage_dedup``) tells the smallest document for
   each window.
5. The groups mark the windows of their documents that a smaller one has.

A passage that very many documents share is one fragment for each group, so it
makes no task large. Work and memory of a task are bounded by the size of a
group or of a bucket of anchors, and their numbers grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.corpus import by_size, flat_bytes, text_values
from basketry.sources.workspace import ensure_checkpoint_dir

GROUP_BYTES = 1 << 21
# Groups whose anchors fill one bucket.
BUCKET_GROUPS = 2
KEPT_BITS = np.uint64(48)
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64) | np.uint64(1)

# Text (bytes) and where documents begin in it -> start and end of each unit, a
# hash of each unit, and where documents begin among the units.
Splitter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
# Fragments as text and offsets -> for every window of every fragment in turn, a
# number that equal windows share.
Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units, anchored by runs of ``run`` units (a power of two)."""

    split: Splitter
    match: Matcher
    length: int
    run: int


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def spread(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def run_hashes(codes: np.ndarray, run: int) -> np.ndarray:
    """A hash of the ``run`` units from each place on."""
    size = 1
    while size < run:
        codes = codes * ODD + np.append(codes[size:], np.zeros(size, np.uint64))[:len(codes)]
        codes ^= codes >> np.uint64(29)
        size *= 2
    return codes * ODD


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the units of each span, the same wherever the span stands."""
    power = np.cumprod(np.full(len(codes) + 1, ODD))
    inverse = np.cumprod(np.full(len(codes) + 1, np.uint64(pow(int(ODD), -1, 2**64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1])])
    values = (sums[ends] - sums[starts]) * inverse[starts]
    return (values ^ values >> np.uint64(32)) * ODD


def find_fragments(codes: np.ndarray, begins: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The first window and the anchor of each fragment.

    ``begins`` has the first unit of each document, and the end of the last.
    """
    place = np.uint64((1 << max(1, len(codes).bit_length())) - 1)
    least = run_hashes(codes, run) & ~place | np.arange(len(codes), dtype=np.uint64)
    size, wanted = 1, length - run + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    windows = ranges(begins[:-1], np.maximum(np.diff(begins) - length + 1, 0))
    anchors = (least[windows] & place).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(anchors) != 0) | (np.diff(windows) != 1)
    return windows[new], anchors[new]


class Group:
    """The documents of a packed row, with their fragments."""

    def __init__(self, row: dict, windows: Windows):
        self.ids = row["ids"]
        self.text = spread(row["text"])
        self.offsets = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
        self.starts, self.ends, self.codes, self.begins = windows.split(self.text, self.offsets)
        steps, ahead = spread(row["fragments"], np.int32).astype(np.int64).reshape(2, -1)
        self.first = np.cumsum(steps)
        self.keys = self._keys(self.first + ahead, windows.run)
        document = np.searchsorted(self.begins, self.first, side="right") - 1
        # A fragment ends where the next one or the last window of its document is.
        following = np.append(self.first[1:], len(self.codes))
        self.count = np.minimum(following, self.begins[document + 1] - windows.length + 1) - self.first
        self.has_id = np.array([i is not None for i in self.ids], bool)[document]
        self.owner = np.array([i or 0 for i in self.ids], np.int64)[document]

    def _keys(self, anchors: np.ndarray, run: int) -> np.ndarray:
        return span_hashes(self.codes, anchors, anchors + run) >> (np.uint64(64) - KEPT_BITS)


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _pack(docs: DataFrame, windows: Windows) -> DataFrame:
    """Groups of documents: ids, text and fragments, each row with a number of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = text_values(batch.column("text")), batch.column("doc_id").to_pylist()
            for part in by_size(np.fromiter(map(len, texts), np.int64, len(texts)), GROUP_BYTES):
                text, offsets = flat_bytes(texts[part])
                _, _, codes, begins = windows.split(text, offsets)
                first, anchors = find_fragments(codes, begins, windows.length, windows.run)
                found = np.stack([np.diff(first, prepend=0), anchors - first]).astype(np.int32)
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids[part], "sizes": np.diff(offsets).tolist(), "text": squeeze(text),
                    "fragments": squeeze(found)}])

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "ids array<long>, sizes array<long>, text binary, fragments binary")
    return packed.withColumn("group", F.monotonically_increasing_id()).checkpoint()


def _shared_anchors(packed: DataFrame, windows: Windows, buckets: int) -> DataFrame:
    """For each group, the hashes of its anchors that several documents have."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                group = Group(row, windows)
                keys, owners = group.keys[group.has_id], group.owner[group.has_id]
                order = np.argsort(keys, kind="stable")
                keys, owners = keys[order], owners[order]
                new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
                if not len(new):
                    continue
                several = np.minimum.reduceat(owners, new) != np.maximum.reduceat(owners, new)
                hashes = keys[new] << np.uint64(1) | several
                bucket = (keys[new] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                parts = np.split(hashes[order], cuts[1:])
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket[order][cuts], "group": np.full(len(cuts), row["group"]),
                    "hashes": [squeeze(np.diff(p, prepend=np.uint64(0))) for p in parts]})

    def meet(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(spread(x.as_py(), np.uint64)) for x in table["hashes"]]
        hashes = np.concatenate(parts)
        _, number, counts = np.unique(hashes >> np.uint64(1), return_inverse=True, return_counts=True)
        common = (counts[number] > 1) | (hashes & np.uint64(1) == 1)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        answers = [p[c] >> np.uint64(1) for p, c in zip(parts, np.split(common, cuts))]
        return pa.table({"group": table["group"], "shared": [squeeze(np.diff(a, prepend=np.uint64(0))) for a in answers]})

    return (packed.mapInArrow(send, "bucket long, group long, hashes binary")
            .groupBy("bucket").applyInArrow(meet, "group long, shared binary")
            .groupBy("group").agg(F.collect_list("shared").alias("shared")))


def _smallest_owners(packed: DataFrame, shared: DataFrame, windows: Windows, buckets: int) -> DataFrame:
    """For each group, the fragments with windows of a smaller document: the
    fragment's hash, a range of its windows and the smallest document for them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                group = Group(row, windows)
                common = np.concatenate([np.cumsum(spread(x, np.uint64)) for x in row["shared"]])
                taken = np.flatnonzero(np.isin(group.keys, common) & group.has_id)
                if not len(taken):
                    continue
                last = group.first[taken] + group.count[taken] + windows.length - 1
                names = span_hashes(group.codes, group.first[taken], last)
                bucket = (group.keys[taken] % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((names, bucket))
                new = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]) != 0)
                owners, one = group.owner[taken][order], order[new]
                low, high = np.minimum.reduceat(owners, new), np.maximum.reduceat(owners, new)
                begin = group.starts[group.first[taken[one]]]
                sizes = group.ends[last[one] - 1] - begin
                cuts = np.append(np.flatnonzero(np.diff(bucket[one], prepend=-1)), len(one))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": bucket[one[a:a + 1]], "group": [row["group"]], "names": [squeeze(names[one[a:b]])],
                        "owners": [squeeze(np.stack([low[a:b], high[a:b]]))], "sizes": [squeeze(sizes[a:b])],
                        "text": [squeeze(group.text[ranges(begin[a:b], sizes[a:b])])]})

    def meet(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [spread(x.as_py(), kind) for x in table[name]]
        parts = column("names", np.uint64)
        names, sizes = np.concatenate(parts), np.concatenate(column("sizes", np.int64))
        low, high = np.concatenate([x.reshape(2, -1) for x in column("owners", np.int64)], axis=1)
        distinct, one, number = np.unique(names, return_index=True, return_inverse=True)
        owner = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(owner, number, low)
        text = np.concatenate(column("text", np.uint8))
        begins = np.cumsum(sizes) - sizes
        text = text[ranges(begins[one], sizes[one])]
        offsets = np.concatenate([[0], np.cumsum(sizes[one])])
        _, _, _, units = windows.split(text, offsets)
        counts = np.diff(units) - windows.length + 1
        # The smallest owner of each window, over all fragments that hold it.
        fragment = np.repeat(np.arange(len(distinct)), counts)
        alike = windows.match(text, offsets)
        smallest = np.full(alike.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, alike, owner[fragment])
        smallest = smallest[alike]
        new = np.flatnonzero(np.diff(fragment, prepend=-1) | np.diff(smallest, prepend=-1))
        place = new - (np.cumsum(counts) - counts)[fragment[new]]
        length = np.diff(np.append(new, len(fragment)))
        # Every group gets the ranges of the fragments that it sent.
        first = np.searchsorted(fragment[new], np.arange(len(distinct) + 1))
        answers, at = [], 0
        for part in parts:
            mine = number[at:at + len(part)]
            runs = ranges(first[mine], first[mine + 1] - first[mine])
            sent = np.repeat(np.arange(at, at + len(part)), first[mine + 1] - first[mine])
            keep = smallest[new[runs]] < high[sent]
            runs, sent = runs[keep], sent[keep]
            answers.append(squeeze(np.stack([names[sent].view(np.int64), place[runs], length[runs], smallest[new[runs]]])))
            at += len(part)
        return pa.table({"group": table["group"], "found": pa.array(answers, pa.binary())})

    return (packed.join(shared, "group")
            .mapInArrow(send, "bucket long, group long, names binary, owners binary, sizes binary, text binary")
            .groupBy("bucket").applyInArrow(meet, "group long, found binary")
            .groupBy("group").agg(F.collect_list("found").alias("found")))


def _covered(group: Group, found: list[bytes], windows: Windows) -> np.ndarray:
    """Which units of a group stand in a window that a smaller document has."""
    edges = np.zeros(len(group.codes) + 1, np.int64)
    answers = np.concatenate([spread(x, np.int64).reshape(4, -1) for x in found], axis=1) if found else np.zeros((4, 0), np.int64)
    if answers.shape[1]:
        answers = answers[:, np.argsort(answers[0], kind="stable")]
        names = span_hashes(group.codes, group.first, group.first + group.count + windows.length - 1).view(np.int64)
        a, b = (np.searchsorted(answers[0], names, side) for side in ("left", "right"))
        runs, fragment = ranges(a, b - a), np.repeat(np.arange(len(names)), b - a)
        keep = (answers[3, runs] < group.owner[fragment]) & group.has_id[fragment]
        starts = group.first[fragment[keep]] + answers[1, runs[keep]]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + answers[2, runs[keep]] + windows.length - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def without_shared_windows(docs: DataFrame, windows: Windows, joint: bytes) -> DataFrame:
    """Every document without the units that stand in a window of a smaller document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` (runs of removed units)
    and ``kept`` (binary: the units that stay, with ``joint`` between them).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    packed = _pack(docs, windows)
    buckets = max(packed.select("group").count() // BUCKET_GROUPS,
                  2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = _shared_anchors(packed, windows, buckets)
    found = _smallest_owners(packed, shared, windows, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                group = Group(row, windows)
                gone = _covered(group, row["found"] or [], windows)
                begins = group.begins
                before = np.concatenate([[0], np.cumsum(gone)])
                opens = gone & ~np.concatenate([[False], gone[:-1]])
                opens[begins[:-1][begins[:-1] < len(gone)]] |= gone[begins[:-1][begins[:-1] < len(gone)]]
                spans = np.concatenate([[0], np.cumsum(opens)])
                kept = []
                for a, b in zip(begins[:-1], begins[1:]):
                    stay = a + np.flatnonzero(~gone[a:b])
                    if joint:
                        text = group.text.data
                        kept.append(joint.join([text[x:y] for x, y in zip(group.starts[stay].tolist(), group.ends[stay].tolist())]))
                    else:
                        kept.append(group.text[stay].tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(group.ids, pa.int64()), "n_units": np.diff(begins),
                    "n_removed": np.diff(before[begins]), "n_spans": np.diff(spans[begins]), "kept": pa.array(kept, pa.binary())})

    return packed.join(found, "group", "left").mapInArrow(
        run, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
