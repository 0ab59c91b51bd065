"""Review quality reports over the landed review text.

A score is valid when its trimmed text, read as a decimal and truncated
toward zero, is 1 to 5. Review times are parsed from ``yyyy-MM-dd HH:mm``
text with optional seconds. Invalid values are never repaired, only counted
or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import seconds_between
from basketry.functions.coerce import parse_minute_timestamp, parse_score, valid_score
from basketry.functions.money import rounded_mean
from basketry.plans.common import sql_rounded_mean, sql_score, sql_timestamp, sql_valid_score, valid_reviews
from basketry.sources.tables import read_table

# Characters trimmed before deciding that a text is blank.
BLANK_CHARS = " \t\n\r"


def coerce_reviews(reviews: DataFrame) -> DataFrame:
    """Typed reviews: integer score and parsed times; every row kept unchanged otherwise."""
    return reviews.select(
        "review_id", "order_id", parse_score("score").alias("score"), "title", "message",
        parse_minute_timestamp("created_at").alias("created_at"),
        parse_minute_timestamp("answered_at").alias("answered_at"))


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Valid reviews and their (rounded) mean per score value, score ascending."""
    return (valid_reviews(reviews).groupBy("valid_score")
            .agg(F.count(F.lit(1)).alias("total_reviews"), F.sum("valid_score").alias("_sum"))
            .select(F.col("valid_score").alias("review_score"), "total_reviews",
                    rounded_mean("_sum", "total_reviews", 4).alias("avg_score"))
            .orderBy("review_score"))


def review_summary(reviews: DataFrame) -> DataFrame:
    """One row: valid reviews, their mean score and the rejected count.

    A single ungrouped aggregate, so an empty table still gives one row.
    """
    s = F.col("_s")
    return (reviews.select(valid_score("score").alias("_s"))
            .agg(F.count(s).alias("valid_reviews"), F.sum(s).alias("_sum"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("valid_reviews", rounded_mean("_sum", "valid_reviews", 4).alias("overall_avg_score"),
                    (F.col("_rows") - F.col("valid_reviews")).alias("rejected_reviews")))


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per reviewed order: valid reviews and their mean, lowest and highest score."""
    s = F.col("_s")
    return (reviews.withColumn("_s", valid_score("score")).groupBy("order_id")
            .agg(F.count(s).alias("valid_reviews"), F.sum(s).alias("_sum"),
                 F.min(s).alias("min_score"), F.max(s).alias("max_score"))
            .select("order_id", "valid_reviews", rounded_mean("_sum", "valid_reviews", 4).alias("avg_score"),
                    "min_score", "max_score"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Hours from survey to answer, per valid score."""
    timed = (valid_reviews(reviews)
             .withColumn("_created", parse_minute_timestamp("created_at"))
             .withColumn("_answered", parse_minute_timestamp("answered_at"))
             .where(F.col("_created").isNotNull() & F.col("_answered").isNotNull())
             .withColumn("_hours", seconds_between("_answered", "_created") / 3600.0))
    return (timed.groupBy(F.col("valid_score").alias("score"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("_hours").alias("avg_hours"),
                 F.max("_hours").alias("max_hours")))


def review_message_length(reviews: DataFrame) -> DataFrame:
    """Message length in characters (code points, untrimmed) per valid score."""
    msgs = (valid_reviews(reviews)
            .where(F.col("message").isNotNull() & (F.trim(F.col("message"), F.lit(BLANK_CHARS)) != ""))
            .withColumn("_chars", F.char_length("message")))
    return (msgs.groupBy(F.col("valid_score").alias("score"))
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("_chars").alias("avg_chars"),
                 F.max("_chars").alias("max_chars")))


def review_is_good(reviews: DataFrame) -> DataFrame:
    """Reviews with the reason they fail validation (NULL when good).

    The score is checked first, then the survey time.
    """
    reason = (F.when(valid_score("score").isNull(), F.lit("score"))
              .when(parse_minute_timestamp("created_at").isNull(), F.lit("created_at")))
    return reviews.withColumn("reason", reason)


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """Rows that fail validation, with their original text and the reason."""
    return (review_is_good(reviews).where(F.col("reason").isNotNull())
            .select("review_id", "order_id", F.col("score").alias("score_text"),
                    F.col("created_at").alias("created_at_text"), "reason"))


def good_reviews(reviews: DataFrame) -> DataFrame:
    """Rows that pass validation, typed."""
    return coerce_reviews(review_is_good(reviews).where(F.col("reason").isNull()).drop("reason"))


def sample_reviews_by_score(reviews: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``k`` uniformly drawn reviews per valid score, without replacement.

    Each row gets a seeded hash of its values as key, so the same seed draws the
    same rows however the table is split, and the ``k`` smallest keys of each
    score are kept; the ``<= k`` filter on ``row_number`` lets Spark keep only
    ``k`` rows per score in every task before the shuffle.
    """
    keyed = valid_reviews(reviews).withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in reviews.columns]))
    w = Window.partitionBy("valid_score").orderBy("_key")
    return (keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
            .select(*reviews.columns, "valid_score"))


def review_answer_rate(reviews: DataFrame) -> DataFrame:
    """Per month the survey was sent: reviews, answered ones, answer rate, mean hours to answer."""
    from basketry.functions.calendar import month_start

    timed = (reviews.withColumn("_created", parse_minute_timestamp("created_at"))
             .withColumn("_answered", parse_minute_timestamp("answered_at"))
             .where(F.col("_created").isNotNull()))
    hours = seconds_between("_answered", "_created") / 3600.0
    return (timed.groupBy(month_start("_created").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("_answered").alias("answered"),
                 F.avg(hours).alias("avg_answer_hours"))
            .withColumn("answer_rate", F.col("answered") / F.col("reviews"))
            .select("month", "reviews", "answered", "answer_rate", "avg_answer_hours"))


# A letter or digit and all letters, digits and combining marks that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How often each word of the messages comes with a score of 1 or 2.

    ``lift`` compares that share with the share of low scores among all counted reviews: 2 is
    twice as often. A word counts once per review, and review rows count as often as they are sent.
    """
    counted = (valid_reviews(reviews).where(F.col("message").isNotNull())
               .select("message", (F.col("valid_score") <= 2).cast("long").alias("_low")))
    low_share = counted.agg(F.avg("_low")).scalar()
    words = F.array_distinct(F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0)))
    return (counted.select(F.explode(words).alias("word"), "_low")
            .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("_low").alias("low_reviews"))
            .withColumn("low_rate", F.col("low_reviews") / F.col("reviews"))
            .withColumn("lift", F.when(low_share > 0, F.col("low_rate") / F.nullif(low_share, F.lit(0.0)))))


# --- jobs over an extract folder -------------------------------------------

def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_reviews")


def review_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_distribution(_reviews(spark, folder))


def review_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_summary(_reviews(spark, folder))


def order_review_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_review_scores(_reviews(spark, folder))


def review_response_time_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(_reviews(spark, folder))


def review_message_length_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_message_length(_reviews(spark, folder))


def review_answer_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_answer_rate(_reviews(spark, folder))


def review_feed_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_reviews(_reviews(spark, folder))


def sample_reviews_by_score_report(spark: SparkSession, folder: str) -> DataFrame:
    return sample_reviews_by_score(_reviews(spark, folder))


def review_complaint_words_report(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_words(read_table(spark, folder, "order_reviews"))


# --- statements of the same results for DuckDB -----------------------------

_VALID = sql_valid_score("score")

REVIEW_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT {_VALID} AS s FROM order_reviews)
SELECT s AS review_score, COUNT(*) AS total_reviews, {sql_rounded_mean('SUM(s)', 'COUNT(*)', 4)} AS avg_score
FROM v WHERE s IS NOT NULL GROUP BY s ORDER BY s
"""

REVIEW_SUMMARY_SQL = f"""
WITH v AS (SELECT {_VALID} AS s FROM order_reviews)
SELECT COUNT(s) AS valid_reviews, {sql_rounded_mean('SUM(s)', 'COUNT(s)', 4)} AS overall_avg_score,
       COUNT(*) - COUNT(s) AS rejected_reviews
FROM v
"""

ORDER_REVIEW_SCORES_SQL = f"""
WITH v AS (SELECT order_id, {_VALID} AS s FROM order_reviews)
SELECT order_id, COUNT(s) AS valid_reviews, {sql_rounded_mean('SUM(s)', 'COUNT(s)', 4)} AS avg_score,
       MIN(s) AS min_score, MAX(s) AS max_score
FROM v GROUP BY order_id
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH v AS (SELECT {_VALID} AS s, {sql_timestamp('created_at')} AS c, {sql_timestamp('answered_at')} AS a
           FROM order_reviews)
SELECT s AS score, COUNT(*) AS reviews,
       AVG((epoch_us(a) - epoch_us(c)) / 1000000 / 3600.0) AS avg_hours,
       MAX((epoch_us(a) - epoch_us(c)) / 1000000 / 3600.0) AS max_hours
FROM v WHERE s IS NOT NULL AND c IS NOT NULL AND a IS NOT NULL
GROUP BY s ORDER BY s
"""

REVIEW_MESSAGE_LENGTH_SQL = f"""
WITH v AS (SELECT {_VALID} AS s, message FROM order_reviews)
SELECT s AS score, COUNT(*) AS messages, AVG(length(message)) AS avg_chars,
       CAST(MAX(length(message)) AS INTEGER) AS max_chars
FROM v WHERE s IS NOT NULL AND message IS NOT NULL AND TRIM(message, ' ' || chr(9) || chr(10) || chr(13)) <> ''
GROUP BY s ORDER BY s
"""

REVIEW_FEED_COERCION_SQL = f"""
SELECT review_id, order_id, {sql_score('score')} AS score, title, message,
       {sql_timestamp('created_at')} AS created_at, {sql_timestamp('answered_at')} AS answered_at
FROM order_reviews
"""

REVIEW_QUARANTINE_SQL = f"""
SELECT review_id, order_id, score AS score_text, created_at AS created_at_text,
       CASE WHEN {_VALID} IS NULL THEN 'score' ELSE 'created_at' END AS reason
FROM order_reviews
WHERE {_VALID} IS NULL OR {sql_timestamp('created_at')} IS NULL
"""

REVIEW_ANSWER_RATE_SQL = f"""
WITH v AS (SELECT {sql_timestamp('created_at')} AS c, {sql_timestamp('answered_at')} AS a FROM order_reviews)
SELECT CAST(date_trunc('month', c) AS DATE) AS month, COUNT(*) AS reviews, COUNT(a) AS answered,
       COUNT(a) / COUNT(*) AS answer_rate,
       AVG((epoch_us(a) - epoch_us(c)) / 1000000 / 3600.0) AS avg_answer_hours
FROM v WHERE c IS NOT NULL GROUP BY 1
"""

REVIEW_COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT message, CAST(s <= 2 AS INTEGER) AS low
           FROM (SELECT message, {sql_valid_score('score')} AS s FROM order_reviews)
           WHERE s IS NOT NULL AND message IS NOT NULL),
w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{Nd}}][\\p{{L}}\\p{{Nd}}\\p{{M}}]*'))) AS word,
             low FROM r)
SELECT word, COUNT(*) AS reviews, CAST(SUM(low) AS BIGINT) AS low_reviews, SUM(low) / COUNT(*) AS low_rate,
       SUM(low) / COUNT(*) / nullif((SELECT AVG(low) FROM r), 0) AS lift
FROM w GROUP BY word
"""
