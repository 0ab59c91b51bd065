"""Basket analysis and approximate statistics against exact brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from basketry.plans import approx, baskets
from basketry.sources import schemas as S
from basketry.sources.tables import load_tables
from tests.conftest import extract


def _lines(spark, baskets_by_order):
    rows = [(o, i + 1, p, "s", None, 1.0, 1.0) for o, items in baskets_by_order.items()
            for i, p in enumerate(items)]
    return spark.createDataFrame(rows, S.LINES_SCHEMA)


def _random_baskets(seed=1, orders=300, products=12):
    rnd = random.Random(seed)
    out = {}
    for o in range(orders):
        size = rnd.choice([1, 1, 2, 3, 4])
        out[f"o{o}"] = [rnd.choice([f"p{j:02d}" for j in range(products)] + [None]) for _ in range(size)]
    return out


def _brute_counts(bmap):
    sets = [frozenset(p for p in items if p is not None) for items in bmap.values()]
    counts = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(sorted(s), k):
                counts[combo] += 1
    return counts


def test_copurchase_pairs_brute_force(spark):
    bmap = _random_baskets()
    # A few baskets hold most products.
    rnd = random.Random(4)
    for i in range(4):
        bmap[f"big{i}"] = rnd.sample([f"p{j:02d}" for j in range(12)], 9)
    counts = _brute_counts(bmap)
    for min_orders in (1, 2, 5):
        want = {c: n for c, n in counts.items() if len(c) == 2 and n >= min_orders}
        got = {(r[0], r[1]): r[2]
               for r in baskets.copurchase_pairs(_lines(spark, bmap), min_orders).collect()}
        assert got == want, min_orders


def test_frequent_itemsets_brute_force(spark):
    bmap = _random_baskets(seed=2)
    counts = _brute_counts(bmap)
    want = {c: n for c, n in counts.items() if n >= 6}
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(_lines(spark, bmap), 6).collect()}
    assert got == want


def test_components_of_products(spark):
    bmap = {"o1": ["a", "b"], "o2": ["b", "c", "b"], "o3": ["d"], "o4": ["e", None], "o5": ["f", "e"]}
    got = {r[0]: (r[1], r[2]) for r in baskets.product_copurchase_components(_lines(spark, bmap)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2)}


def _within_rank(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return got in values and lo - tol * n <= q * n <= hi + tol * n


def test_approx_quantiles_are_within_rank_tolerance(spark):
    t = load_tables(spark, extract("sf0.01"))
    got = approx.approx_order_value_median(t.lines).first()
    pdf = (t.lines.where(F.col("price").isNotNull() & F.col("freight").isNotNull())
           .groupBy("order_id").agg(F.sum(F.col("price").cast("decimal(18,2)") + F.col("freight").cast("decimal(18,2)")).alias("v"))
           .toPandas())
    values = [float(v) for v in pdf["v"]]
    assert got["orders"] == len(values)
    assert _within_rank(values, got["p50"], 0.5, 0.005)
    assert _within_rank(values, got["p90"], 0.9, 0.005)


def test_approx_distinct_subscribers_within_five_percent(spark):
    t = load_tables(spark, extract("sf0.01"))
    got = {r[0]: r[2] for r in approx.approx_customers_by_country(t.customers).collect()}
    exact = {r[0]: r[1] for r in t.customers.groupBy(F.upper(F.trim("country_code")))
             .agg(F.count_distinct("subscriber_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_sellers_threshold(spark):
    t = load_tables(spark, extract("odd"))
    n = t.lines.count()
    exact = {r[0]: r[1] for r in t.lines.groupBy("seller_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_sellers(t.lines).collect()}
    assert set(got) == {s for s, c in exact.items() if c >= 0.01 * n}
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_revenue_quantiles_within_rank_tolerance(spark):
    t = load_tables(spark, extract("odd"))
    got = {r["category"]: r for r in approx.approx_revenue_quantiles(t.lines, t.products).collect()}
    from basketry.operators.lookup import with_category
    priced = (t.lines.where(F.col("price").isNotNull() & F.col("freight").isNotNull())
              .withColumn("v", (F.col("price").cast("decimal(18,2)") + F.col("freight").cast("decimal(18,2)")).cast("double")))
    pdf = with_category(priced, t.products).select("category", "v").toPandas()
    for cat, grp in pdf.groupby("category"):
        values = list(grp["v"])
        row = got[cat]
        assert row["lines"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(values, row[col], q, 0.01), (cat, col)


def test_delay_percentiles_within_rank_tolerance(spark):
    t = load_tables(spark, extract("sf0.01"))
    from basketry.operators.latest import latest_orders
    got = {(r["year"], r["month"]): r for r in approx.approx_delay_percentiles(t.orders).collect()}
    d = (latest_orders(t.orders).where(F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull()
                                       & F.col("estimated_at").isNotNull())
         .select(F.year("purchased_at").alias("y"), F.month("purchased_at").alias("m"),
                 F.datediff(F.to_date("delivered_at"), F.to_date("estimated_at")).alias("d")).toPandas())
    for (y, m), grp in d.groupby(["y", "m"]):
        values = list(grp["d"])
        row = got[(y, m)]
        assert row["orders"] == len(values)
        assert _within_rank(values, row["p50_days"], 0.5, 0.01)
        assert _within_rank(values, row["p95_days"], 0.95, 0.01)
