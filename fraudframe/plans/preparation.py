"""Preparing the enriched transaction table from the six source tables.

The prepared table is the input of every analysis and model downstream:
transactions cleaned of exact repeats and denied (transaction, customer) pairs,
joined 1:1 with their location, rule-engine flag and timing rows, N:1 with the
device, and left-joined to the customer, with contact gaps filled.

Plan shape: each table is de-duplicated by one shuffle with map-side
pre-aggregation; the three 1:1 joins share one hash partitioning on
``transaction_id``; devices (a fixed, small dimension) and, when measured small,
customers and the denylist are broadcast, otherwise joined by shuffle with
adaptive skew splitting for hot customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.operators.cleaning import (
    as_categorical, deduplicate, drop_missing, exclude_key_pairs, fill_constant,
    rename_columns,
)
from fraudframe.operators.joins import (
    DEFAULT_BROADCAST_ROWS, join_detail, join_dimension, join_optional,
)
from fraudframe.session import Scratch, fresh_work_path
from fraudframe.sources.ingest import (
    INGESTED_VIEWS_SQL, ingest_raw_tables, load_tables, read_table,
)
from fraudframe.sources.tables import SCHEMAS, SOURCE_TABLES

# Renames applied once both country columns sit side by side.
COUNTRY_RENAMES = {"country_x": "merchant_country", "country_y": "customer_country"}
# Contact and location gaps filled with a constant after the join.
UNKNOWN_FILLS = {"zip_code": "Unknown", "browser": "Unknown", "email": "Unknown",
                 "phone": "Unknown"}
# Columns treated as categories rather than numbers.
CATEGORICAL_IDS = ("zip_code", "customer_id")


def merge_six(transactions: DataFrame, locations: DataFrame, flags: DataFrame,
              time_table: DataFrame, devices: DataFrame, customers: DataFrame,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Four inner joins and a left join to customers, in the source order.

    Non-key columns found on both sides get ``_x``/``_y`` suffixes, so the
    merchant country becomes ``country_x`` and the customer country ``country_y``.
    """
    df = join_detail(transactions, locations)
    df = join_detail(df, flags)
    df = join_detail(df, time_table)
    df = join_dimension(df, devices, "device_id", "inner", max_broadcast_rows)
    return join_optional(df, customers, "customer_id", max_broadcast_rows)


def finish_prepared(merged: DataFrame) -> DataFrame:
    """Rename countries, treat ids as text, drop nameless rows, fill gaps."""
    df = rename_columns(merged, COUNTRY_RENAMES)
    df = as_categorical(df, CATEGORICAL_IDS)
    df = drop_missing(df, ["name"])
    return fill_constant(df, UNKNOWN_FILLS)


def clean_sources(tables: Mapping[str, DataFrame], denied_pairs: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """De-duplicate the six tables and drop denied pairs from transactions."""
    cleaned = {name: deduplicate(tables[name]) for name in SOURCE_TABLES}
    cleaned["transactions"] = exclude_key_pairs(
        cleaned["transactions"], denied_pairs, max_rows=max_broadcast_rows)
    return cleaned


def prepare(tables: Mapping[str, DataFrame], denied_pairs: DataFrame,
            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The prepared transaction table as one lazy plan."""
    c = clean_sources(tables, denied_pairs, max_broadcast_rows)
    merged = merge_six(c["transactions"], c["locations"], c["flags"], c["time_table"],
                       c["devices"], c["customers"], max_broadcast_rows)
    return finish_prepared(merged)


def prepared_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and join the six source tables into the enriched transaction table."""
    t = load_tables(spark, tables_dir, SOURCE_TABLES + ["denied_pairs"])
    return prepare(t, t["denied_pairs"])


def integrated_six(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six tables merged as they are, without any cleaning."""
    t = load_tables(spark, tables_dir, SOURCE_TABLES)
    return merge_six(t["transactions"], t["locations"], t["flags"], t["time_table"],
                     t["devices"], t["customers"])


def integrated_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions joined to their locations and customers only.

    Only transactions are de-duplicated; denied pairs are removed; locations and
    customers join as they are, so their repeats still multiply rows.
    """
    t = load_tables(spark, tables_dir, ["transactions", "locations", "customers",
                                        "denied_pairs"])
    tx = exclude_key_pairs(deduplicate(t["transactions"]), t["denied_pairs"])
    df = join_detail(tx, t["locations"])
    df = join_dimension(df, t["customers"], "customer_id", "inner")
    df = rename_columns(df, COUNTRY_RENAMES)
    df = rename_columns(df, {"country": "merchant_country"})
    return as_categorical(df, ["customer_id"])


def _stage(step: str, phase: str, df: DataFrame, with_fraud: bool) -> DataFrame:
    fraud = (F.count_if(F.col("Class") == 1) if with_fraud
             else F.lit(None).cast("bigint"))
    return df.agg(F.count(F.lit(1)).alias("rows"), fraud.alias("fraud")).select(
        F.lit(step).alias("step"), F.lit(phase).alias("phase"), "rows", "fraud")


def prepare_in_steps(tables: Mapping[str, DataFrame], denied_pairs: DataFrame, scratch: Scratch,
                     columns: Sequence[str] = (),
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """The merged rows before the last cleaning step, and the row counts around every step.

    Each step is computed once and saved in ``scratch``, where the counts and the
    next step read it. ``columns`` narrows the merged rows.
    """
    cleaned = {name: scratch.save(deduplicate(tables[name]), name) for name in SOURCE_TABLES}
    tx_after = scratch.save(exclude_key_pairs(cleaned["transactions"], denied_pairs,
                                              max_rows=max_broadcast_rows), "kept")
    merged = merge_six(tx_after, cleaned["locations"], cleaned["flags"],
                       cleaned["time_table"], cleaned["devices"], cleaned["customers"],
                       max_broadcast_rows)
    merged = scratch.save(merged.select(*columns) if columns else merged, "merged")
    final = drop_missing(merged, ["name"])
    parts = []
    for name in SOURCE_TABLES:
        fraud = name == "transactions"
        parts += [_stage(f"dedup_{name}", "before", tables[name], fraud),
                  _stage(f"dedup_{name}", "after", cleaned[name], fraud)]
    parts += [_stage("denylist", "before", cleaned["transactions"], True),
              _stage("denylist", "after", tx_after, True),
              _stage("join", "before", tx_after, True),
              _stage("join", "after", merged, True),
              _stage("drop_missing_name", "before", merged, True),
              _stage("drop_missing_name", "after", final, True)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def pick(phase: str, col: str):
        return F.max(F.when(F.col("phase") == phase, F.col(col)))

    counts = (stacked.groupBy("step")
              .agg(pick("before", "rows").alias("rows_before"),
                   pick("after", "rows").alias("rows_after"),
                   (pick("before", "fraud") - pick("after", "fraud")).alias("fraud_removed"))
              .select("step", "rows_before", "rows_after",
                      (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                      "fraud_removed"))
    return merged, counts


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts around every step of the preparation, with fraud rows removed."""
    t = load_tables(spark, tables_dir, SOURCE_TABLES + ["denied_pairs"])
    with Scratch(spark, "audit") as scratch:
        return prepare_in_steps(t, t["denied_pairs"], scratch, ["Class", "name"])[1].checkpoint()


def write_prepared(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the prepared table to ``folder``/transactions and its row counts per step to ``folder``/audit."""
    t = load_tables(spark, tables_dir, SOURCE_TABLES + ["denied_pairs"])
    with Scratch(spark, "prepare") as scratch:
        merged, counts = prepare_in_steps(t, t["denied_pairs"], scratch)
        finish_prepared(merged).write.parquet(f"{folder}/transactions")
        counts.coalesce(1).write.parquet(f"{folder}/audit")


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared table and its row counts per step; returns the table as written.

    Both lie in a new folder ``prepared-...`` below ``spark.checkpoint.dir``, which
    ``inputFiles()`` of the result names.
    """
    folder = fresh_work_path(spark, "prepared")
    write_prepared(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/transactions")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize and write the eight raw tables; one count line per table."""
    return ingest_raw_tables(spark, tables_dir, fresh_work_path(spark, "ingested"))


__all__ = [
    "merge_six", "finish_prepared", "clean_sources", "prepare", "prepared_transactions",
    "integrated_six", "integrated_three", "prepare_in_steps", "cleaning_audit", "write_prepared",
    "prepare_transactions",
    "ingest_report", "read_table",
]


_V = ", ".join(f't."V{i}"' for i in range(1, 29))

# Reference SQL (DuckDB) of the prepared table body; it reads the ``<table>_i``
# views of ``INGESTED_VIEWS_SQL`` and can be nested as a subquery.
PREPARED_SELECT_SQL = f"""
WITH tx AS (SELECT DISTINCT * FROM transactions_i),
tx_kept AS (
  SELECT * FROM tx WHERE NOT EXISTS (
    SELECT 1 FROM denied_pairs_i d
    WHERE d.transaction_id = tx.transaction_id AND d.customer_id = tx.customer_id)),
loc AS (SELECT DISTINCT * FROM locations_i),
fl AS (SELECT DISTINCT * FROM flags_i),
tt AS (SELECT DISTINCT * FROM time_table_i),
dv AS (SELECT DISTINCT * FROM devices_i),
cu AS (SELECT DISTINCT * FROM customers_i)
SELECT t.transaction_id, {_V}, t.Amount, t.Class,
       CAST(t.customer_id AS VARCHAR) AS customer_id, t.device_id,
       loc.ip_address, loc.country AS merchant_country, loc.city,
       coalesce(loc.zip_code, 'Unknown') AS zip_code, loc.merchant,
       fl.is_flagged, fl.rule_code, fl.risk_score,
       tt.tx_time, tt.received_at, tt.channel,
       coalesce(dv.browser, 'Unknown') AS browser, dv.os, dv.device_type, dv.user_agent,
       dv.first_seen,
       cu.name, cu.age, coalesce(cu.email, 'Unknown') AS email,
       coalesce(cu.phone, 'Unknown') AS phone, cu.country AS customer_country,
       cu.credit_score, cu.join_date
FROM tx_kept t
JOIN loc ON loc.transaction_id = t.transaction_id
JOIN fl ON fl.transaction_id = t.transaction_id
JOIN tt ON tt.transaction_id = t.transaction_id
JOIN dv ON dv.device_id = t.device_id
LEFT JOIN cu ON cu.customer_id = t.customer_id
WHERE cu.name IS NOT NULL
"""

# Reference SQL (DuckDB) of the prepared transaction table.
PREPARED_TRANSACTIONS_SQL = INGESTED_VIEWS_SQL + f"""
SELECT * FROM ({PREPARED_SELECT_SQL}) prepared
"""

_TX_COLUMNS = ", ".join(f't."{f}"' for f in SCHEMAS["transactions"].fieldNames())

# Reference SQL (DuckDB) of the uncleaned six-table merge, as a nestable body.
INTEGRATED_SIX_SELECT_SQL = f"""
SELECT {_TX_COLUMNS}, l.ip_address, l.country AS country_x, l.city, l.zip_code, l.merchant,
       f.is_flagged, f.rule_code, f.risk_score, m.tx_time, m.received_at, m.channel,
       d.browser, d.os, d.device_type, d.user_agent, d.first_seen,
       c.name, c.age, c.email, c.phone, c.country AS country_y, c.credit_score, c.join_date
FROM transactions_i t
JOIN locations_i l ON l.transaction_id = t.transaction_id
JOIN flags_i f ON f.transaction_id = t.transaction_id
JOIN time_table_i m ON m.transaction_id = t.transaction_id
JOIN devices_i d ON d.device_id = t.device_id
LEFT JOIN customers_i c ON c.customer_id = t.customer_id
"""

INTEGRATED_SIX_SQL = INGESTED_VIEWS_SQL + "\n" + INTEGRATED_SIX_SELECT_SQL

_TX_TEXT_ID = ", ".join(
    f't."{f}"' if f != "customer_id" else 'CAST(t.customer_id AS VARCHAR) AS customer_id'
    for f in SCHEMAS["transactions"].fieldNames())

INTEGRATED_THREE_SQL = INGESTED_VIEWS_SQL + f""",
tx AS (SELECT DISTINCT * FROM transactions_i),
kept AS (SELECT * FROM tx WHERE NOT EXISTS (
  SELECT 1 FROM denied_pairs_i d
  WHERE d.transaction_id = tx.transaction_id AND d.customer_id = tx.customer_id))
SELECT {_TX_TEXT_ID}, l.ip_address, l.country AS merchant_country, l.city, l.zip_code,
       l.merchant, c.name, c.age, c.email, c.phone, c.country AS customer_country,
       c.credit_score, c.join_date
FROM kept t JOIN locations_i l ON l.transaction_id = t.transaction_id
JOIN customers_i c ON c.customer_id = t.customer_id
"""

CLEANING_AUDIT_SQL = INGESTED_VIEWS_SQL + """,
tx AS (SELECT DISTINCT * FROM transactions_i),
kept AS (SELECT * FROM tx WHERE NOT EXISTS (
  SELECT 1 FROM denied_pairs_i d
  WHERE d.transaction_id = tx.transaction_id AND d.customer_id = tx.customer_id)),
loc AS (SELECT DISTINCT * FROM locations_i), fl AS (SELECT DISTINCT * FROM flags_i),
tt AS (SELECT DISTINCT * FROM time_table_i), dv AS (SELECT DISTINCT * FROM devices_i),
cu AS (SELECT DISTINCT * FROM customers_i),
merged AS (SELECT t.Class, cu.name FROM kept t
  JOIN loc ON loc.transaction_id = t.transaction_id
  JOIN fl ON fl.transaction_id = t.transaction_id
  JOIN tt ON tt.transaction_id = t.transaction_id
  JOIN dv ON dv.device_id = t.device_id
  LEFT JOIN cu ON cu.customer_id = t.customer_id),
steps AS (
  SELECT 'dedup_transactions' AS step, (SELECT count(*) FROM transactions_i) AS b,
         (SELECT count(*) FROM tx) AS a,
         (SELECT count_if(Class = 1) FROM transactions_i) - (SELECT count_if(Class = 1) FROM tx) AS f
  UNION ALL SELECT 'dedup_locations', (SELECT count(*) FROM locations_i),
         (SELECT count(*) FROM loc), NULL
  UNION ALL SELECT 'dedup_flags', (SELECT count(*) FROM flags_i), (SELECT count(*) FROM fl), NULL
  UNION ALL SELECT 'dedup_time_table', (SELECT count(*) FROM time_table_i),
         (SELECT count(*) FROM tt), NULL
  UNION ALL SELECT 'dedup_devices', (SELECT count(*) FROM devices_i), (SELECT count(*) FROM dv), NULL
  UNION ALL SELECT 'dedup_customers', (SELECT count(*) FROM customers_i),
         (SELECT count(*) FROM cu), NULL
  UNION ALL SELECT 'denylist', (SELECT count(*) FROM tx), (SELECT count(*) FROM kept),
         (SELECT count_if(Class = 1) FROM tx) - (SELECT count_if(Class = 1) FROM kept)
  UNION ALL SELECT 'join', (SELECT count(*) FROM kept), (SELECT count(*) FROM merged),
         (SELECT count_if(Class = 1) FROM kept) - (SELECT count_if(Class = 1) FROM merged)
  UNION ALL SELECT 'drop_missing_name', (SELECT count(*) FROM merged),
         (SELECT count(*) FROM merged WHERE name IS NOT NULL),
         (SELECT count_if(Class = 1) FROM merged)
           - (SELECT count_if(Class = 1) FROM merged WHERE name IS NOT NULL))
SELECT step, b AS rows_before, a AS rows_after, b - a AS rows_removed,
       CAST(f AS BIGINT) AS fraud_removed FROM steps
"""
