"""Mixing the sources of a corpus in wanted proportions.

Every source has a weight, and the mix has as many words as the corpus. Each
source's target is its weighted share of them, but no more than ``MOST_REPEATS`` times its
own size; what that leaves over goes to the other sources by weight.

Words are handed out in blocks of equal size. The corpus is dealt to shards of a few
hundred documents by a hash of their ids, and within each shard the sources get
blocks as parties get seats by the Sainte-Laguë method: the next block goes to the source with the
highest quotient of what it should get and the odd number 2 n + 1, where n is the number of
blocks it has. Only the last few blocks are ever in doubt, so only their quotients are
ranked. A source then fills its blocks from its documents in that shard, in an order
that a seed decides: all of them as often as they fit as a whole, and then the first ones once more.
One document may be cut, the others are taken whole.

Shards keep their size as the corpus grows, and a source that holds most of it is spread
over all of them. Texts are read once, to count their words.

Defined results for odd rows: a null or empty text has size 0 and nothing is taken from it.
A null source is a source of its own, the last one. Repeated rows count each time. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.operators.ranking import global_positions
from basketry.sources.workspace import ensure_checkpoint_dir

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 500
# Up to this many sources are sent to all tasks instead of being joined by a shuffle.
MOST_SENT = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``sizes`` (``source``, ``size``).

    The sources in order of their names take the ``weights`` in turn, again and again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_positions(totals, totals.columns, [F.col("source").asc_nulls_last()])
    share = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_global") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = placed.select("source", "source_size", share.alias("weight")).checkpoint()
    most = F.col("source_size") * most_repeats
    all_words = sources.agg(F.sum("source_size")).first()[0] or 0
    # What one unit of weight is worth rises with every source that reaches its most.
    unit, full = 0.0, -1
    while True:
        at_most = most <= F.col("weight") * F.lit(unit)
        row = sources.agg(F.count_if(at_most).alias("full"), F.sum(F.when(at_most, most).otherwise(0)).alias("given"),
                          F.sum(F.when(at_most, 0).otherwise(F.col("weight"))).alias("open")).first()
        if row.full == full or not row.open:
            return sources.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(unit)).alias("target"))
        unit, full = (all_words - row.given) / row.open, row.full


def apportioned(parties: DataFrame, shard: str, party: str, votes: str) -> DataFrame:
    """``shard``, ``party`` and its ``seats``: each shard has as many seats as votes, given to the highest quotients."""
    all_of_shard = Window.partitionBy(shard).orderBy(F.col(party).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # However the quotients fall, a party's seats differ from its votes by no more than this.
    doubt = F.col(votes) / F.col("_all") * F.col("_parties") / 2 + 1
    ranked = Window.partitionBy(shard).orderBy(F.desc("_quotient"), F.col(party).asc_nulls_last())
    return (parties
            .select(shard, party, votes, F.sum(votes).over(all_of_shard).alias("_all"),
                    F.count(F.lit(1)).over(all_of_shard).alias("_parties"))
            .withColumn("_sure", F.greatest(F.floor(F.col(votes) - doubt), F.lit(0)))
            .withColumn("_seats", F.round("_all").cast("long"))
            .withColumn("_open", F.col("_seats") - F.sum("_sure").over(all_of_shard))
            .select("*", F.explode(F.sequence(F.col("_sure"), F.ceil(F.col(votes) + doubt))).alias("_had"))
            .withColumn("_quotient", F.col(votes) / (2 * F.col("_had") + 1))
            .withColumn("_place", F.row_number().over(ranked))
            .groupBy(shard, party).agg((F.first("_sure") + F.count_if(F.col("_place") <= F.col("_open"))).alias("seats")))


def source_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
               block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Columns: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and ``taken``: the
    words taken, repeats counted. A document is taken ``taken / size`` times; the last time perhaps in part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_repeats).checkpoint()
    sent = F.broadcast(targets) if targets.count() <= MOST_SENT else targets
    shards = max(1, sized.count() // SHARD_DOCUMENTS)
    rows = (sized.join(sent.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards))))
    own = Window.partitionBy("shard", "source")
    order = own.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined_up = rows.withColumns({"_here": F.sum("size").over(own), "_before": F.coalesce(F.sum("size").over(order), F.lit(0))})
    parties = rows.where("size > 0").groupBy("shard", "source").agg(
        (F.sum("size") * F.first("target") / F.first("source_size") / block_words).alias("votes"))
    seats = apportioned(parties, "shard", "source", "votes").select(
        F.col("shard").alias("_shard"), F.col("source").alias("_source"), "seats")
    words = F.least(F.coalesce("seats", F.lit(0)) * block_words, F.col("_here") * most_repeats)
    again = F.least(F.greatest(F.col("_words") - F.col("_times") * F.col("_here") - F.col("_before"), F.lit(0)), F.col("size"))
    return (lined_up.join(seats, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_words", words)
            .withColumn("_times", F.when(F.col("_here") > 0, F.floor(F.col("_words") / F.col("_here"))).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_times") * F.col("size") + again).cast("long").alias("taken")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` go into a mix of all sources."""
    return source_mix(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
