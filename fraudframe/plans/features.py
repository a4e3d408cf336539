"""Feature jobs: group counts and means, tenure, category buckets and codes.

The group features give each row its context: how busy the row's country,
city, merchant, device and customer are, and how long the customer has been a
customer. Per-key tables are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import days_between, strict_iso_date
from fraudframe.operators import features as feat
from fraudframe.operators.cleaning import deduplicate, fill_constant
from fraudframe.operators.joins import join_detail
from fraudframe.plans.preparation import PREPARED_SELECT_SQL, prepared_transactions
from fraudframe.session import Scratch, materialize
from fraudframe.sources.ingest import INGESTED_VIEWS_SQL, load_tables, read_table
from fraudframe.sources.tables import NUMERIC_FEATURES

# Reference date for tenure when none is given.
DEFAULT_AS_OF = "2026-04-01"

# Prepared categories bucketed to their most frequent values before encoding.
BUCKETED_CATEGORIES = ["merchant_country", "customer_country", "city", "merchant", "zip_code"]


def add_transaction_features(prepared: DataFrame) -> DataFrame:
    """Group-count, group-mean and tenure features on prepared rows."""
    df = feat.location_counts(prepared, "merchant_country", "city", "merchant",
                              merchant_aggs={"merchant_avg_amount": F.avg("Amount")})
    df = feat.group_mean(df, ["device_id"], "Amount", "device_avg_amount")
    df = feat.group_count(df, ["customer_id"], "transaction_id", "customer_transaction_count")
    return feat.days_since_latest(df, "join_date", "customer_days_since_join")


def fraud_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with their group-count, group-mean and tenure features."""
    prepared = materialize(prepared_transactions(spark, tables_dir))
    out = add_transaction_features(prepared)
    return out.select(
        "transaction_id", "merchant_country", "city", "merchant", "device_id", "customer_id",
        "Amount", "Class", "country_transaction_count", "city_transaction_count",
        "avg_city_transactions_per_country", "merchant_transaction_count",
        "merchant_avg_amount", "device_avg_amount", "customer_transaction_count",
        "customer_days_since_join")


def location_count_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location row: country, city and merchant counts and the mean city count."""
    loc = read_table(spark, tables_dir, "locations")
    return feat.location_counts(loc, "country", "city", "merchant")


def device_avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction row, the mean amount on its device."""
    tx = read_table(spark, tables_dir, "transactions").select(
        "transaction_id", "device_id", "Amount")
    return feat.group_mean(tx, ["device_id"], "Amount", "device_avg_amount")


def customer_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction row, the transactions of its customer."""
    tx = read_table(spark, tables_dir, "transactions").select("transaction_id", "customer_id")
    return feat.group_count(tx, ["customer_id"], "transaction_id", "customer_transaction_count")


def merchant_avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount and joined rows per merchant, over transactions joined to locations."""
    t = load_tables(spark, tables_dir, ["transactions", "locations"])
    joined = join_detail(t["transactions"].select("transaction_id", "Amount"),
                         t["locations"].select("transaction_id", "merchant"))
    return joined.groupBy("merchant").agg(F.count(F.lit(1)).alias("joined_rows"),
                                          F.avg("Amount").alias("merchant_avg_amount"))


def parse_join_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' join date text as a date (NULL unless exact valid YYYY-MM-DD)."""
    cu = read_table(spark, tables_dir, "customers")
    return cu.select("customer_id", "join_date", strict_iso_date("join_date").alias("join_day"))


def days_since_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each customer's join date to the latest join date in the table."""
    cu = read_table(spark, tables_dir, "customers").select("customer_id", "join_date")
    return feat.days_since_latest(cu, "join_date", "days_since_join").select(
        "customer_id", "days_since_join")


def join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year in which each customer joined."""
    cu = read_table(spark, tables_dir, "customers")
    return cu.select("customer_id", F.year(strict_iso_date("join_date")).alias("join_year"))


def tenure(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``join_year`` and ``customer_tenure`` (days from join to ``as_of``)."""
    day = strict_iso_date("join_date")
    return df.withColumns({"join_year": F.year(day),
                           "customer_tenure": days_between(day, F.to_date(F.lit(as_of)))})


def customer_tenure(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days each customer has been a customer as of ``as_of``."""
    cu = read_table(spark, tables_dir, "customers")
    return tenure(cu, as_of).select("customer_id", "customer_tenure")


def customer_features(spark: SparkSession, tables_dir: str,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct customer rows with contact gaps filled, join year and tenure."""
    cu = deduplicate(read_table(spark, tables_dir, "customers"))
    cu = fill_constant(cu, {"email": "Unknown", "phone": "Unknown"})
    return tenure(cu, as_of)


def bucket_rare(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Prepared categories with all but their ``top`` most frequent values as 'Other'."""
    prepared = materialize(prepared_transactions(spark, tables_dir))
    kept = feat.fit_top_values(prepared, BUCKETED_CATEGORIES, top)
    return feat.apply_top_values(prepared, kept).select("transaction_id", *BUCKETED_CATEGORIES)


def customer_behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared row with its customer's payments of the 24 hours before, the time since the
    last one, and the numbers of addresses that its customer and its device ever used.

    Only earlier payments count, so the features hold no knowledge of the future.
    """
    with Scratch(spark, "customer-behaviour") as scratch:
        rows = scratch.save(prepared_transactions(spark, tables_dir).select(
            "transaction_id", "customer_id", "device_id", "tx_time", "Amount", "Class", "ip_address"), "prepared")
        payments = rows.select("customer_id", "transaction_id", "tx_time", "Amount").distinct()
        recent = feat.activity_before(payments, "customer_id", "tx_time", "Amount")
        out = rows.withColumn("micros", F.unix_micros("tx_time")).join(recent, ["customer_id", "micros"], "left")
        for key, name in ("customer_id", "customer_ip_count"), ("device_id", "device_ip_count"):
            used = rows.select(key, "ip_address").distinct().groupBy(key).agg(F.count("ip_address").alias(name))
            out = out.join(used, key, "left")
        return out.select(
            "transaction_id", "customer_id", "device_id", "tx_time", "Amount", "Class",
            F.col("recent_count").alias("previous_24h_count"), F.round("recent_amount", 2).alias("previous_24h_amount"),
            ((F.col("micros") - F.col("last_micros")) / 1e6).alias("seconds_since_previous"),
            "customer_ip_count", "device_ip_count").checkpoint()


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location countries coded by the sorted customer-country vocabulary."""
    t = load_tables(spark, tables_dir, ["customers", "locations"])
    vocab = feat.fit_vocabulary(t["customers"], "country", "country_code")
    return feat.ordinal_codes(t["locations"].select("transaction_id", "country"), "country",
                              vocab, "country_code")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions' numeric features centred and scaled by population std."""
    tx = read_table(spark, tables_dir, "transactions")
    params = feat.fit_standardizer(tx, NUMERIC_FEATURES)
    return feat.apply_standardizer(tx.select("transaction_id", *NUMERIC_FEATURES), params)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over the ingested views.

_STRICT_DATE_SQL = ("CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                    "THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END")


def _location_counts_sql(src: str, country: str) -> str:
    return f"""
SELECT s.*, cc.n AS country_transaction_count, ci.n AS city_transaction_count,
       ca.a AS avg_city_transactions_per_country, mc.n AS merchant_transaction_count
FROM {src} s
LEFT JOIN (SELECT {country}, count(transaction_id) AS n FROM {src} WHERE {country} IS NOT NULL
           GROUP BY 1) cc ON cc.{country} = s.{country}
LEFT JOIN (SELECT {country}, city, count(transaction_id) AS n FROM {src}
           WHERE {country} IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) ci
       ON ci.{country} = s.{country} AND ci.city = s.city
LEFT JOIN (SELECT {country}, sum(r * n) / sum(r) AS a FROM (
             SELECT {country}, city, count(*) AS r, count(transaction_id) AS n FROM {src}
             WHERE {country} IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) GROUP BY 1) ca
       ON ca.{country} = s.{country}
LEFT JOIN (SELECT merchant, count(transaction_id) AS n FROM {src} WHERE merchant IS NOT NULL
           GROUP BY 1) mc ON mc.merchant = s.merchant"""


LOCATION_COUNT_FEATURES_SQL = INGESTED_VIEWS_SQL + "\n" + _location_counts_sql(
    "locations_i", "country")

FRAUD_FEATURE_TABLE_SQL = INGESTED_VIEWS_SQL + f""",
prepared AS ({PREPARED_SELECT_SQL}),
counted AS ({_location_counts_sql("prepared", "merchant_country")}),
latest AS (SELECT max({_STRICT_DATE_SQL}) AS d FROM prepared)
SELECT c.transaction_id, c.merchant_country, c.city, c.merchant, c.device_id, c.customer_id,
       c.Amount, c.Class, c.country_transaction_count, c.city_transaction_count,
       c.avg_city_transactions_per_country, c.merchant_transaction_count,
       ma.a AS merchant_avg_amount, da.a AS device_avg_amount,
       cu.n AS customer_transaction_count,
       CAST(latest.d - {_STRICT_DATE_SQL.replace('join_date', 'c.join_date')} AS BIGINT)
         AS customer_days_since_join
FROM counted c CROSS JOIN latest
LEFT JOIN (SELECT merchant, avg(Amount) AS a FROM prepared WHERE merchant IS NOT NULL
           GROUP BY 1) ma ON ma.merchant = c.merchant
LEFT JOIN (SELECT device_id, avg(Amount) AS a FROM prepared WHERE device_id IS NOT NULL
           GROUP BY 1) da ON da.device_id = c.device_id
LEFT JOIN (SELECT customer_id, count(transaction_id) AS n FROM prepared
           WHERE customer_id IS NOT NULL GROUP BY 1) cu ON cu.customer_id = c.customer_id"""

DEVICE_AVG_AMOUNT_SQL = INGESTED_VIEWS_SQL + """
SELECT t.transaction_id, t.device_id, t.Amount, d.a AS device_avg_amount FROM transactions_i t
LEFT JOIN (SELECT device_id, avg(Amount) AS a FROM transactions_i WHERE device_id IS NOT NULL
           GROUP BY 1) d ON d.device_id = t.device_id"""

CUSTOMER_TRANSACTION_COUNT_SQL = INGESTED_VIEWS_SQL + """
SELECT t.transaction_id, t.customer_id, c.n AS customer_transaction_count FROM transactions_i t
LEFT JOIN (SELECT customer_id, count(transaction_id) AS n FROM transactions_i
           WHERE customer_id IS NOT NULL GROUP BY 1) c ON c.customer_id = t.customer_id"""

MERCHANT_AVG_AMOUNT_SQL = INGESTED_VIEWS_SQL + """
SELECT l.merchant, count(*) AS joined_rows, avg(t.Amount) AS merchant_avg_amount
FROM transactions_i t JOIN locations_i l ON l.transaction_id = t.transaction_id
GROUP BY l.merchant"""

PARSE_JOIN_DATES_SQL = INGESTED_VIEWS_SQL + f"""
SELECT customer_id, join_date, {_STRICT_DATE_SQL} AS join_day FROM customers_i"""

DAYS_SINCE_JOIN_SQL = INGESTED_VIEWS_SQL + f"""
SELECT customer_id,
       CAST((SELECT max({_STRICT_DATE_SQL}) FROM customers_i) - {_STRICT_DATE_SQL} AS BIGINT)
         AS days_since_join
FROM customers_i"""

JOIN_YEAR_SQL = INGESTED_VIEWS_SQL + f"""
SELECT customer_id, CAST(year({_STRICT_DATE_SQL}) AS INTEGER) AS join_year FROM customers_i"""

CUSTOMER_TENURE_SQL = INGESTED_VIEWS_SQL + f"""
SELECT customer_id, CAST(DATE '{DEFAULT_AS_OF}' - {_STRICT_DATE_SQL} AS BIGINT) AS customer_tenure
FROM customers_i"""

CUSTOMER_FEATURES_SQL = INGESTED_VIEWS_SQL + f"""
SELECT customer_id, name, age, coalesce(email, 'Unknown') AS email,
       coalesce(phone, 'Unknown') AS phone, country, credit_score, join_date,
       CAST(year({_STRICT_DATE_SQL}) AS INTEGER) AS join_year,
       CAST(DATE '{DEFAULT_AS_OF}' - {_STRICT_DATE_SQL} AS BIGINT) AS customer_tenure
FROM (SELECT DISTINCT * FROM customers_i)"""

ORDINAL_ENCODE_SQL = INGESTED_VIEWS_SQL + """
SELECT l.transaction_id, l.country,
       CASE WHEN l.country IS NULL THEN NULL ELSE coalesce(v.code, -1) END AS country_code
FROM locations_i l LEFT JOIN (
  SELECT country, row_number() OVER (ORDER BY country) - 1 AS code
  FROM (SELECT DISTINCT country FROM customers_i WHERE country IS NOT NULL)) v
ON v.country = l.country"""

STANDARDIZE_SQL = INGESTED_VIEWS_SQL + ",\nst AS (SELECT " + ", ".join(
    f'avg("{c}") AS "m_{c}", stddev_pop("{c}") AS "s_{c}"' for c in NUMERIC_FEATURES) + \
    " FROM transactions_i)\nSELECT t.transaction_id, " + ", ".join(
    f'(t."{c}" - st."m_{c}") / CASE WHEN st."s_{c}" = 0 THEN 1 ELSE st."s_{c}" END AS "{c}"'
    for c in NUMERIC_FEATURES) + " FROM transactions_i t, st"

BUCKET_RARE_SQL = INGESTED_VIEWS_SQL + f""",
prepared AS ({PREPARED_SELECT_SQL}),
""" + ",\n".join(f"""k_{c} AS (
  SELECT {c} AS v FROM (
    SELECT {c}, row_number() OVER (ORDER BY count(*) DESC, {c}) AS rk,
           count(*) OVER () AS nd
    FROM prepared WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rk <= 20 AND nd > 20),
d_{c} AS (SELECT count(DISTINCT {c}) > 20 AS big FROM prepared)""" for c in BUCKETED_CATEGORIES) + \
    "\nSELECT p.transaction_id, " + ", ".join(
        f"CASE WHEN (SELECT big FROM d_{c}) THEN CASE WHEN p.{c} IN (SELECT v FROM k_{c}) "
        f"THEN p.{c} ELSE 'Other' END ELSE p.{c} END AS {c}" for c in BUCKETED_CATEGORIES) + \
    " FROM prepared p"

CUSTOMER_BEHAVIOUR_FEATURES_SQL = INGESTED_VIEWS_SQL + f""",
p AS (SELECT * FROM ({PREPARED_SELECT_SQL}) q),
pay AS (SELECT DISTINCT customer_id, transaction_id, tx_time, Amount FROM p WHERE tx_time IS NOT NULL),
moments AS (SELECT DISTINCT customer_id, tx_time FROM pay),
recent AS (
  SELECT m.customer_id, m.tx_time, count(b.tx_time) FILTER (b.tx_time >= m.tx_time - INTERVAL 24 HOURS) AS n,
         round(coalesce(sum(b.Amount) FILTER (b.tx_time >= m.tx_time - INTERVAL 24 HOURS), 0), 2) AS amount, max(b.tx_time) AS last
  FROM moments m LEFT JOIN pay b ON b.customer_id = m.customer_id AND b.tx_time < m.tx_time GROUP BY ALL)
SELECT p.transaction_id, p.customer_id, p.device_id, p.tx_time, p.Amount, p.Class, r.n AS previous_24h_count,
       r.amount AS previous_24h_amount, (epoch_us(p.tx_time) - epoch_us(r.last)) / 1e6 AS seconds_since_previous,
       c.n AS customer_ip_count, d.n AS device_ip_count
FROM p LEFT JOIN recent r ON r.customer_id = p.customer_id AND r.tx_time = p.tx_time
LEFT JOIN (SELECT customer_id, count(DISTINCT ip_address) AS n FROM p GROUP BY ALL) c ON c.customer_id = p.customer_id
LEFT JOIN (SELECT device_id, count(DISTINCT ip_address) AS n FROM p GROUP BY ALL) d ON d.device_id = p.device_id"""
