"""Declared schemas of the five raw shop tables.

Reading under a declared schema skips inference, keeps postal codes as text
and makes a missing or retyped column fail at read time instead of deep
inside a report. Review scores and review times land as text; the coercion
functions in ``basketry.functions.coerce`` type them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from basketry.functions.coerce import clean_column_name

ORDERS = "shop_orders"
CUSTOMERS = "customer_list"
LINES = "order_lines"
PRODUCTS = "product_catalog"
REVIEWS = "order_reviews"

TABLE_NAMES = (ORDERS, CUSTOMERS, LINES, PRODUCTS, REVIEWS)


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


_S, _TS, _D = T.StringType(), T.TimestampNTZType(), T.DateType()

ORDERS_SCHEMA = _fields(
    ("order_id", _S), ("customer_trx_id", _S), ("order_status", _S),
    ("purchased_at", _TS), ("approved_at", _TS), ("carrier_at", _TS),
    ("delivered_at", _TS), ("estimated_at", _TS), ("updated_at", _TS),
)

CUSTOMERS_SCHEMA = _fields(
    ("customer_trx_id", _S), ("subscriber_id", _S), ("subscribe_date", _D),
    ("first_order_date", _D), ("postal_code", _S), ("city", _S), ("country", _S),
    ("country_code", _S), ("age", T.IntegerType()), ("gender", _S),
)

LINES_SCHEMA = _fields(
    ("order_id", _S), ("item_no", T.IntegerType()), ("product_id", _S),
    ("seller_id", _S), ("ship_limit_at", _TS), ("price", T.DoubleType()),
    ("freight", T.DoubleType()),
)

PRODUCTS_SCHEMA = _fields(
    ("product_id", _S), ("category", _S), ("weight_g", T.DoubleType()),
    ("length_cm", T.DoubleType()), ("height_cm", T.DoubleType()),
    ("width_cm", T.DoubleType()),
)

# Reviews land as text: score and both times are coerced by the reports.
REVIEWS_SCHEMA = _fields(
    ("review_id", _S), ("order_id", _S), ("score", _S), ("title", _S),
    ("message", _S), ("created_at", _S), ("answered_at", _S),
)

TYPED_REVIEWS_SCHEMA = _fields(
    ("review_id", _S), ("order_id", _S), ("score", T.IntegerType()), ("title", _S),
    ("message", _S), ("created_at", _TS), ("answered_at", _TS),
)

SCHEMAS = {
    ORDERS: ORDERS_SCHEMA,
    CUSTOMERS: CUSTOMERS_SCHEMA,
    LINES: LINES_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    REVIEWS: REVIEWS_SCHEMA,
}

# Natural key of each table, used by the integrity reports.
NATURAL_KEYS = {
    ORDERS: ("order_id",),
    CUSTOMERS: ("customer_trx_id",),
    LINES: ("order_id", "item_no"),
    PRODUCTS: ("product_id",),
    REVIEWS: ("review_id",),
}

# The shop's own headers, in lower case, where they differ from our column names.
HEADER_NAMES = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "carrier_at",
    "order_delivered_customer_date": "delivered_at",
    "order_estimated_delivery_date": "estimated_at",
    "customer_postal_code": "postal_code",
    "customer_city": "city",
    "customer_country": "country",
    "customer_country_code": "country_code",
    "order_item_id": "item_no",
    "shipping_limit_date": "ship_limit_at",
    "freight_value": "freight",
    "product_category_name": "category",
    "product_weight_gr": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
    "review_score": "score",
    "review_comment_title_en": "title",
    "review_comment_message_en": "message",
    "review_creation_date": "created_at",
    "review_answer_timestamp": "answered_at",
}
# The shop's own order files do not say when a row last changed.
OPTIONAL_COLUMNS = {"updated_at"}


def match_headers(headers: list[str], schema: T.StructType) -> dict[str, str | None]:
    """The header in a file for each column of ``schema``.

    Byte-order marks and white space around a header don't matter, and the
    shop's own headers are understood. A missing column is an error, except
    an optional one, which gets None.
    """
    found: dict[str, str] = {}
    for header in headers:
        name = clean_column_name(header).lower()
        found.setdefault(HEADER_NAMES.get(name, name), header)
    missing = [n for n in schema.names if n not in found and n not in OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} among {', '.join(headers)}")
    return {n: found.get(n) for n in schema.names}
