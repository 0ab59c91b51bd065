"""Finding benchmark items in a training corpus by shared word windows.

The hashes of the benchmark's windows of ten words are sent to all tasks, as bits that mark how
they end. Every document is cut into words and each of its positions is looked up: first the window's two
leading words, which rules out nearly all positions cheaply, then the whole window. The few
windows that are left are joined to the benchmark's by their words, so a match is a match of the words
themselves. Documents are never shuffled; only these windows are.

All sizes of benchmark take this path. The marks have a fixed largest size; a benchmark of many
millions of windows only lets more windows through to the comparison.

Defined results for odd rows: a null or empty text, or one without words, has no
words and no hits. A benchmark item of fewer than ten words is one window; one
without words is none; one without id marks words but is not listed. Repeated
documents are judged one by one, repeated items count once. Empty tables give
an empty result or one without hits. Other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.sources.workspace import ensure_checkpoint_dir

WINDOW = 10
# The bits that mark hashes are no more than two to this power.
MOST_SLOTS = 24
# Bits for each window. With fewer, most long documents would have some place that seems to hold one.
BITS_EACH = 128
# Up to this many windows are sent to all tasks to be compared, more are joined by a shuffle.
MOST_SENT = 100_000
# Everything in ASCII but digits and letters separates words; other characters are part of them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased and other letters unchanged."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() would change letters outside ASCII, so it serves plain ASCII only.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _start(length: int) -> str:
    """SQL for the hash of the first two words of the window of ``words`` at ``i``."""
    return f"xxhash64({', '.join(f'words[i + {k}]' for k in range(min(2, length)))})"


def _window(length: int) -> str:
    return f"concat_ws(' ', {', '.join(f'words[i + {k}]' for k in range(length))})"


def _places(length: int) -> str:
    return f"if(size(words) >= {length}, sequence(0, size(words) - {length}), array())"


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``length``, ``start`` and ``words`` of every window of every item."""
    items = benchmark.select(F.col("item_id").cast("string"), normalised_words(F.col("text")).alias("words"))
    parts = []
    for length in range(1, window + 1):
        own = items.where(F.size("words") >= length if length == window else F.size("words") == length)
        parts.append(own.select("item_id", F.lit(length).alias("length"), F.explode(F.expr(
            f"transform({_places(length)}, i -> struct({_start(length)} AS start, {_window(length)} AS words))"))
            .alias("w")).select("item_id", "length", "w.start", "w.words"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out.distinct()


def _marks(hashes: DataFrame, slots: int, name: str) -> DataFrame:
    """One row with the array ``name``: a bit for each end of a hash, set if one of ``hashes`` (column ``hash``) has it."""
    # Shifting a number takes the last six bits of the distance, as there are 64 in each.
    used = (hashes.select(F.expr(_part("hash", slots)).alias("id"), F.expr("CAST(hash & 63 AS int)").alias("bit"))
            .groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    parts = hashes.sparkSession.range(slots // 64).join(used, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return parts.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda part: part["bits"]).alias(name))


def _part(hashed: str, slots: int) -> str:
    return f"CAST(shiftright({hashed} & {slots - 1}L, 6) AS int)"


def _marked(hashed: str, name: str, slots: int) -> str:
    return f"shiftright({name}[{_part(hashed, slots)}], CAST({hashed} & 63L AS int)) & 1L = 1L"


def _with_suspects(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """``rows`` with ``suspects``: the places (``at``), lengths and texts of what seem to be windows in ``words``.

    Every occurrence is among them. Others get in when their hashes end like those of windows.
    """
    found = F.expr("CAST(array() AS array<struct<at: int, length: int, words: string>>)")
    marks, hashes = rows.sparkSession.range(1).select(), {}
    for length, count in windows.groupBy("length").count().collect():
        own, slots = windows.where(F.col("length") == length), 1 << min(MOST_SLOTS, max(10, (BITS_EACH * count).bit_length()))
        marks = (marks.crossJoin(_marks(own.select(F.col("start").alias("hash")), slots, f"starts_{length}"))
                 .crossJoin(_marks(own.select(F.xxhash64("words").alias("hash")), slots, f"texts_{length}")))
        hashes[f"begun_{length}"] = F.expr(f"transform({_places(length)}, i -> {_start(length)})")
        places = f"filter({_places(length)}, i -> {_marked(f'begun_{length}[i]', f'starts_{length}', slots)})"
        places = f"filter({places}, i -> {_marked(f'xxhash64({_window(length)})', f'texts_{length}', slots)})"
        found = F.concat(found, F.expr(f"transform({places}, i -> struct(i AS at, {length} AS length, {_window(length)} AS words))"))
    # The arrays of hashes are used at every place, so they must not be worked out there.
    hashed = rows.select("*", F.explode(F.array(F.struct(F.lit(0).alias("none"), *[h.alias(n) for n, h in hashes.items()]))).alias("hashed"))
    return (hashed.select(*rows.columns, "hashed.*").crossJoin(F.broadcast(marks.checkpoint()))
            .select(*rows.columns, found.alias("suspects")))


def _confirmed(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """``row``, ``at``, ``length`` and ``item_id`` for every window that ``suspects`` of ``rows`` really hold."""
    named = windows.select("item_id", "words")
    sent = F.broadcast(named) if windows.count() <= MOST_SENT else named
    return (rows.where(F.size("suspects") > 0).select("row", F.inline("suspects")).join(sent, "words")
            .select("row", "at", "length", "item_id"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every row of ``docs``.

    ``n_hit`` counts the words inside any benchmark window, and ``items`` lists
    the ids (as strings, sorted) of the items whose windows occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window).checkpoint()
    texts = docs.select("doc_id", normalised_words(F.col("text")).alias("words"))
    scanned = (_with_suspects(texts, windows)
               .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), "suspects")
               .checkpoint())
    covered = F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(at, at + length - 1)"))))
    hits = _confirmed(scanned, windows).groupBy("row").agg(
        F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return (scanned.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window.

    Only documents that seem to hold one are set aside, compared with the windows and joined
    back, so the texts of all others are neither stored nor shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window).checkpoint()
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    scanned = _with_suspects(docs.select(columns, normalised_words(F.col("text")).alias("words")), windows)

    def where(wanted: Column) -> DataFrame:
        # A filter would be pushed below the splitting into words and split the
        # text anew at every position; a generator of one row or none stays here.
        chosen = F.explode(F.when(wanted, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
        return scanned.select("doc", "suspects", chosen.alias("chosen"))

    aside = where(F.size("suspects") > 0).select(F.monotonically_increasing_id().alias("row"), "doc", "suspects").checkpoint()
    cleared = aside.join(_confirmed(aside, windows).select("row").distinct(), "row", "left_anti")
    return where(F.size("suspects") == 0).select("doc.*").unionAll(cleared.select("doc.*"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold windows of ten words of ``benchmark``, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
