"""Operators against brute-force versions on small built inputs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from basketry.functions.money import rounded_mean
from basketry.operators.components import connected_components
from basketry.operators.latest import latest_orders
from basketry.operators.ranking import dense_rank_by, sequence_by, top_k_per_group
from basketry.sources import schemas as S
from tests.fixtures import ts


def test_dense_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(f"s{i}", rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.choice([1, 2, 2, 3]), rnd.choice(["a", "b", None]))
            for i in range(300)]
    df = spark.createDataFrame(data, "seller string, revenue double, orders int, grp string")
    for buckets in (1, 3, 7, None):
        got = {r["seller"]: r["rank"] for r in dense_rank_by(df, [("revenue", True), ("orders", True)],
                                                             buckets=buckets).collect()}
        keys = sorted({(r[1], r[2]) for r in data}, key=lambda k: (k[0] is None, -(k[0] or 0), -k[1]))
        want = {r[0]: keys.index((r[1], r[2])) + 1 for r in data}
        assert got == want
    by_group = {r["seller"]: r["rank"] for r in dense_rank_by(df, [("revenue", True)], partition_by=["grp"],
                                                              buckets=4).collect()}
    _check_group_ranks(data, by_group)


def _check_group_ranks(data, by_group):
    for g in ("a", "b", None):
        members = [r for r in data if r[3] == g]
        keys = sorted({r[1] for r in members}, key=lambda k: (k is None, -(k or 0)))
        assert all(by_group[r[0]] == keys.index(r[1]) + 1 for r in members)


def test_sequence_by_numbers_each_group(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["a", "b", "c"]), f"o{i:03d}", rnd.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(data, "grp string, id string, t int")
    got = {(r["grp"], r["id"]): (r["seq"], r["_prev_t"])
           for r in sequence_by(df, ["grp"], [("t", False), ("id", False)]).collect()}
    _check_sequence(data, got)


def _check_sequence(data, got):
    for g in ("a", "b", "c"):
        ordered = sorted((r for r in data if r[0] == g), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(ordered):
            assert got[(g, r[1])] == (i + 1, ordered[i - 1][2] if i else None)


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), ("b", 5)], "g string, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]


def test_rounded_mean_is_half_away_from_zero(spark):
    cases = [(Decimal("1.005"), 1), (Decimal("2.5"), 2), (Decimal("-2.5"), 2), (Decimal("10"), 3),
             (Decimal("0.00"), 7), (Decimal("-1.005"), 1), (Decimal("29643"), 10000)]
    df = spark.createDataFrame([(t, n) for t, n in cases], "t decimal(18,3), n long")
    got = [r[0] for r in df.select(rounded_mean("t", "n", 2)).collect()]
    for (t, n), g in zip(cases, got):
        q = (t / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(q)
    assert df.select(rounded_mean(F.lit(5), F.lit(0), 2)).first()[0] is None


def test_latest_orders_picks_latest_then_delivered(spark):
    rows = [
        ("o1", "t", "shipped", None, None, None, None, None, ts("2024-01-01 00:00")),
        ("o1", "t", "delivered", None, None, None, ts("2024-01-03 00:00"), None, ts("2024-01-02 00:00")),
        ("o2", "t", "a", None, None, None, None, None, ts("2024-01-02 00:00")),
        ("o2", "t", "b", None, None, None, ts("2024-01-01 00:00"), None, ts("2024-01-02 00:00")),
        (None, "t", "c", None, None, None, None, None, ts("2024-01-09 00:00")),
    ]
    df = spark.createDataFrame(rows, S.ORDERS_SCHEMA)
    got = {r["order_id"]: r["order_status"] for r in latest_orders(df).collect()}
    assert got == {"o1": "delivered", "o2": "b"}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"n{i:02d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == want


def test_connected_components_long_chain(spark):
    nodes = [f"c{i:03d}" for i in range(120)]
    edges = list(zip(nodes[1:], nodes[:-1]))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r["component"] for r in got.collect()} == {"c000"}


def test_connected_components_do_not_multiply_nodes(spark, monkeypatch):
    """What each round stores comes from joins and groups alone, with no copies of the nodes."""
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    plans, store = [], type(nodes).checkpoint

    def checkpoint(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, *args, **kwargs)

    monkeypatch.setattr(type(nodes), "checkpoint", checkpoint)
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d"}
    assert len(plans) > 2 and not any("Generate" in plan for plan in plans)


def test_reports_stay_exact_with_a_hot_key(spark):
    """One seller holds a third of all lines and one order has many states."""
    from basketry.plans import sellers
    from basketry.sources import schemas as S

    rnd = random.Random(11)
    lines = []
    for i in range(3000):
        seller = "hot" if i % 3 == 0 else f"s{rnd.randint(0, 40)}"
        price = None if i % 97 == 0 else round(rnd.uniform(1, 200), 2)
        lines.append((f"o{rnd.randint(0, 900)}", 1, f"p{rnd.randint(0, 50)}", seller, None, price,
                      round(rnd.uniform(0, 20), 2)))
    df = spark.createDataFrame(lines, S.LINES_SCHEMA)
    got = {r["seller_id"]: (r["rank"], r["total_revenue"], r["total_orders"], r["total_items_sold"])
           for r in sellers.seller_ranking(df).collect()}
    want = {}
    for seller in {r[3] for r in lines}:
        mine = [r for r in lines if r[3] == seller]
        revs = [Decimal(str(r[5])) + Decimal(str(r[6])) for r in mine if r[5] is not None]
        want[seller] = (float(sum(revs)) if revs else None, len({r[0] for r in mine}), len(mine))
    keys = sorted({(v[0], v[1]) for v in want.values()}, key=lambda k: (k[0] is None, -(k[0] or 0), -k[1]))
    assert got == {s: (keys.index((v[0], v[1])) + 1, *v) for s, v in want.items()}

    states = [("hot", "t", f"s{i}", None, None, None, None, None, ts(f"2024-01-01 {i // 60:02d}:{i % 60:02d}"))
              for i in range(600)]
    latest = latest_orders(spark.createDataFrame(states, S.ORDERS_SCHEMA).repartition(8)).collect()
    assert [(r["order_id"], r["order_status"]) for r in latest] == [("hot", "s599")]


def test_weighted_category_equals_repeating_rows(spark):
    from basketry.operators.lookup import with_category, with_weighted_category

    lines = spark.createDataFrame([("p1", 2), ("p2", 1), (None, 3), ("p9", 1)], "product_id string, _weight long")
    # p1 listed three times under two categories; p2 once with no category.
    products = spark.createDataFrame(
        [("p1", "A", 1.0, 1.0, 1.0, 1.0), ("p1", "A", 1.0, 1.0, 1.0, 1.0), ("p1", "B", 1.0, 1.0, 1.0, 1.0),
         ("p2", None, 1.0, 1.0, 1.0, 1.0)], S.PRODUCTS_SCHEMA)
    weighted = {(r["product_id"], r["category"]): r["_weight"]
                for r in with_weighted_category(lines, products).collect()}
    repeated = {}
    for r in with_category(lines, products).collect():
        key = (r["product_id"], r["category"])
        repeated[key] = repeated.get(key, 0) + r["_weight"]
    assert weighted == repeated == {("p1", "A"): 4, ("p1", "B"): 2, ("p2", "Unknown"): 1,
                                    (None, "Unknown"): 3, ("p9", "Unknown"): 1}
