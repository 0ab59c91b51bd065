"""File headers, products listed twice, and samples that don't depend on the scan."""

from __future__ import annotations

import os

import pytest

from basketry.plans import profile
from basketry.plans.products import product_performance
from basketry.plans.reviews import sample_reviews_by_score
from basketry.sources import schemas as S
from basketry.sources.csv import read_typed
from basketry.sources.tables import read_table


def test_padded_and_marked_parquet_names_load(spark, scratch):
    spark.createDataFrame([("p1", "Toys", 1.0, 2.0, 3.0, 4.0)],
                          "`﻿product_id` string, ` category ` string, weight_g double, length_cm double, "
                          "height_cm double, width_cm double").write.parquet(f"{scratch}/{S.PRODUCTS}.parquet")
    row = read_table(spark, scratch, S.PRODUCTS).first()
    assert (row.product_id, row.category, row.width_cm) == ("p1", "Toys", 4.0)


def test_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([("p1",)], "product_id string").write.parquet(f"{scratch}/{S.PRODUCTS}.parquet")
    with pytest.raises(ValueError, match="category"):
        read_table(spark, scratch, S.PRODUCTS)


def test_shop_headers_load_from_text(spark, scratch):
    with open(f"{scratch}/orders.csv", "w", encoding="utf-8") as f:
        f.write("﻿Order_ID;Customer_Trx_ID;Order_Status;Order_Purchase_Timestamp;Order_Approved_At;"
                "Order_Delivered_Carrier_Date;Order_Delivered_Customer_Date;Order_Estimated_Delivery_Date\n"
                "o1;t1;shipped;2024-05-06 07:08;;;;2024-05-20 00:00\n")
    row = read_typed(spark, f"{scratch}/orders.csv", S.ORDERS_SCHEMA).first()
    assert (row.order_id, row.order_status, str(row.purchased_at)) == ("o1", "shipped", "2024-05-06 07:08:00")
    assert row.updated_at is None


def test_product_listed_twice_has_two_equal_rows(spark):
    lines = spark.createDataFrame([("o1", 1, "p1", "s1", 10.0, 1.0), ("o2", 1, "p1", "s1", 10.0, 1.0)],
                                  "order_id string, item_no int, product_id string, seller_id string, price double, freight double")
    products = spark.createDataFrame([("p1", "Toys"), ("p1", "Toys")], "product_id string, category string")
    reviews = spark.createDataFrame([("r1", "o1", "4")], "review_id string, order_id string, score string")
    rows = [tuple(r) for r in product_performance(lines, products, reviews).collect()]
    assert rows == [("p1", "Toys", 2, 22.0, 4.0, 1)] * 2


def test_review_sample_ignores_partitions(spark):
    reviews = spark.createDataFrame([(f"r{i}", f"o{i}", str(1 + i % 5)) for i in range(500)],
                                    "review_id string, order_id string, score string")
    draws = [{r.review_id for r in sample_reviews_by_score(reviews.repartition(n), k=7).collect()} for n in (1, 5)]
    assert draws[0] == draws[1] and len(draws[0]) == 35


def test_profile_and_schema_follow_the_files(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    fields = [pa.field("\ufeffkey ", pa.int32(), nullable=False), pa.field("extra", pa.string())]
    for name in S.TABLE_NAMES:
        pq.write_table(pa.table([[1, 1], ["a", None]], schema=pa.schema(fields)), os.path.join(scratch, f"{name}.parquet"))
    assert {tuple(r)[1:] for r in profile.dataset_profile_report(spark, scratch).collect()} == {(2, 2, "key, extra")}
    assert {tuple(r)[1:] for r in profile.dataset_schema_report(spark, scratch).collect()} == {
        (1, "key", "int", False), (2, "extra", "string", True)}


def test_key_health_by_hand(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert tuple(profile.duplicate_keys("t", df, ("k",)).first()) == ("t", "k", 6, 2, 2, 1, 2)
    assert tuple(profile.duplicate_keys("t", df.limit(0), ("k",)).first()) == ("t", "k", 0, 0, 0, 0, 0)
