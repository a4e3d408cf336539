"""Profiling jobs over the raw and prepared fraud tables.

Each function reads the tables it needs from ``tables_dir`` (as ingested) and
returns a report DataFrame. Reports over several tables are unions of per-table
aggregations; each table is scanned once per report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudframe.operators import profiling as prof
from fraudframe.operators.cleaning import deduplicate, impute_mean
from fraudframe.operators.joins import DEFAULT_BROADCAST_ROWS, join_small, join_with_suffixes
from fraudframe.operators.ordered import exact_quantiles
from fraudframe.plans.preparation import integrated_six, integrated_three, prepared_transactions
from fraudframe.plans.preparation import INTEGRATED_SIX_SELECT_SQL, INTEGRATED_THREE_SQL, PREPARED_SELECT_SQL
from fraudframe.session import Scratch
from fraudframe.sources.exports import load_csv
from fraudframe.sources.ingest import INGESTED_VIEWS_SQL, load_tables, read_table
from fraudframe.sources.tables import (
    NUMERIC_FEATURES, RAW_TABLES, SCHEMAS, SOURCE_TABLES, TABLE_KEYS,
)

TRANSACTION_NUMERIC = NUMERIC_FEATURES + ["Class"]
# Tables that are delivered as CSV exports.
EXPORTED_TABLES = ["transactions", "creditcard", "locations", "customers"]
CREDITCARD_COLUMNS = ["Time"] + NUMERIC_FEATURES + ["Class"]


def _union(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def csv_export_profile(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the CSV exports ``<exports_dir>/<table>.csv`` and total every column of what was loaded."""
    return _union(prof.column_totals(load_csv(spark, f"{exports_dir.rstrip('/')}/{name}.csv", SCHEMAS[name]))
                  .select(F.lit(name).alias("table_name"), "*") for name in EXPORTED_TABLES)


def schema_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every column of every table."""
    t = load_tables(spark, tables_dir, RAW_TABLES)
    return _union([prof.schema_profile(t[n], n) for n in RAW_TABLES])


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw tables and of the prepared table."""
    t = load_tables(spark, tables_dir, RAW_TABLES)
    parts = [prof.table_shape(t[n], n) for n in RAW_TABLES]
    parts.append(prof.table_shape(prepared_transactions(spark, tables_dir), "prepared"))
    return _union(parts)


def describe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of numeric transaction columns."""
    return prof.describe(read_table(spark, tables_dir, "transactions"), TRANSACTION_NUMERIC)


def describe_transactions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``describe_transactions`` with one-pass approximate quartiles."""
    return prof.describe(read_table(spark, tables_dir, "transactions"), TRANSACTION_NUMERIC,
                         exact=False, relative_error=0.001)


def null_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of every raw table, after ingest normalization."""
    t = load_tables(spark, tables_dir, RAW_TABLES)
    return _union([prof.null_counts(t[n], n) for n in RAW_TABLES])


def merge_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the uncleaned six-table merge that hold NULLs."""
    return prof.missing_report(integrated_six(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the first per key value, for each keyed table."""
    names = ["transactions", "locations", "flags", "time_table", "devices", "customers",
             "denied_pairs"]
    t = load_tables(spark, tables_dir, names)
    return _union([prof.duplicate_key_count(t[n], TABLE_KEYS[n]).select(
        F.lit(n).alias("table_name"), F.lit(TABLE_KEYS[n]).alias("key_column"), "surplus")
        for n in names])


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus fully identical rows in every raw table."""
    t = load_tables(spark, tables_dir, RAW_TABLES)
    return _union([prof.duplicate_row_count(t[n]).select(F.lit(n).alias("table_name"),
                                                         "surplus") for n in RAW_TABLES])


def transaction_id_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the id columns of transactions and their share of rows."""
    return prof.uniqueness_report(read_table(spark, tables_dir, "transactions"),
                                  ["transaction_id", "customer_id", "device_id"])


def location_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact country, city and merchant text of the location table."""
    return prof.value_counts(read_table(spark, tables_dir, "locations"),
                             ["country", "city", "merchant"])


def class_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fraud class in transactions and in the credit card extract."""
    t = load_tables(spark, tables_dir, ["transactions", "creditcard"])
    return _union([prof.class_balance(t[n], n) for n in ["transactions", "creditcard"]])


def prepared_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine and fraud counts per country and city value of the prepared table."""
    return prof.crosstab_by_class(prepared_transactions(spark, tables_dir),
                                  ["merchant_country", "customer_country", "city"])


def location_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest distinct values of the location text columns."""
    return prof.distinct_values(read_table(spark, tables_dir, "locations"),
                                ["country", "city", "zip_code"], 10)


def labelled_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns of the two labelled extracts with at most one value."""
    t = load_tables(spark, tables_dir, ["transactions", "creditcard"])
    return _union([prof.constant_columns(t[n], n, prof.numeric_columns(t[n]))
                   for n in ["transactions", "creditcard"]])


def transaction_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts per numeric transaction feature."""
    return prof.iqr_outliers(read_table(spark, tables_dir, "transactions"), NUMERIC_FEATURES)


def top_outlier_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen features with the largest share of interquartile outliers."""
    report = transaction_outliers(spark, tables_dir)
    return prof.top_by_metric(report, "percent", "column_name", 15).select(
        "column_name", "rank", "outliers", "percent")


def transaction_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """25-bin equal-width histograms of each numeric transaction feature."""
    return prof.histogram(read_table(spark, tables_dir, "transactions"), NUMERIC_FEATURES, 25)


def transaction_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per numeric transaction feature and fraud class."""
    return prof.box_stats(read_table(spark, tables_dir, "transactions"), NUMERIC_FEATURES)


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of transaction amounts on a 200-point grid."""
    return prof.density_curve(read_table(spark, tables_dir, "transactions"), "Amount", 200)


def creditcard_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share of each credit card column in each hour of the extract."""
    return prof.missingness_map(read_table(spark, tables_dir, "creditcard"), "Time",
                                NUMERIC_FEATURES + ["Class"], 3600.0)


def transaction_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of numeric transaction columns."""
    return prof.correlation_matrix(read_table(spark, tables_dir, "transactions"),
                                   TRANSACTION_NUMERIC)


def label_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each transaction feature with the fraud label, ranked."""
    return prof.target_correlation(read_table(spark, tables_dir, "transactions"),
                                   NUMERIC_FEATURES, "Class")


def label_correlation_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen features most and least correlated with the label."""
    ranked = label_correlations(spark, tables_dir)
    return prof.extremes_by_rank(ranked, 15).select(
        "end", "column_name", F.col("rank").alias("position"), "r")


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row whose id occurs more than once, with its occurrences."""
    tx = read_table(spark, tables_dir, "transactions")
    counts = (tx.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))
    return join_small(tx, counts, "transaction_id", "inner")


def conflicting_ids_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated transactions sharing an id, joined to their existing customer."""
    t = load_tables(spark, tables_dir, ["transactions", "customers"])
    tx = deduplicate(t["transactions"])
    counts = (tx.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).drop("__n"))
    shared = join_small(tx, counts, "transaction_id", "left_semi")
    return join_small(shared, t["customers"], "customer_id", "inner")


def linked_on_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions paired with credit card records carrying the same exact V2."""
    t = load_tables(spark, tables_dir, ["transactions", "creditcard"])
    joined = join_with_suffixes(t["transactions"], t["creditcard"], "V2", "inner")
    return joined.select("transaction_id", "Time", "V2", "Amount_x", "Amount_y",
                         "Class_x", "Class_y")


def compare_labelled_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiset comparison of transactions and credit card rows on shared columns."""
    t = load_tables(spark, tables_dir, ["transactions", "creditcard"])
    return prof.compare_multisets(t["transactions"], t["creditcard"], TRANSACTION_NUMERIC)


def extract_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each shared feature's distribution differs between the new payments and the older extract.

    To be read before both are used together: rank 1 has drifted most.
    """
    t = load_tables(spark, tables_dir, ["transactions", "creditcard"])
    drift = prof.distribution_distances(t["transactions"], t["creditcard"], NUMERIC_FEATURES)
    order = Window.orderBy(F.col("ks").desc_nulls_last(), "column_name")  # one row per column
    return drift.select("column_name", F.col("left_values").alias("transactions_values"),
                        F.col("right_values").alias("creditcard_values"), "ks", F.row_number().over(order).alias("rank"))


def transaction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five transaction rows by id, customer and amount."""
    tx = read_table(spark, tables_dir, "transactions")
    order = [F.col("transaction_id").asc_nulls_first(), F.col("customer_id").asc_nulls_first(),
             F.col("Amount").asc_nulls_first()]
    return prof.preview(tx, order, 5)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty merchants with the most location rows."""
    return prof.top_categories(read_table(spark, tables_dir, "locations"), "merchant", 20)


def imputed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with feature gaps filled by means, then unlabelled rows dropped."""
    tx = read_table(spark, tables_dir, "transactions")
    filled = impute_mean(tx, NUMERIC_FEATURES)
    return filled.na.drop(how="any", subset=["Class", "customer_id"])


def denylist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many transaction rows each denied pair matches, before exclusion.

    Only transactions whose id is listed take part: they are picked by a
    semi-join against the listed ids before any shuffle of the large table.
    """
    t = load_tables(spark, tables_dir, ["transactions", "denied_pairs"])
    pairs = t["denied_pairs"].groupBy("transaction_id", "customer_id").agg(
        F.count(F.lit(1)).alias("listings"))
    ids = pairs.select("transaction_id").distinct()
    listed = join_small(t["transactions"].select("transaction_id", "customer_id"), ids,
                        "transaction_id", "left_semi")
    listed = listed.select("transaction_id", F.col("customer_id").alias("__cust"),
                           F.lit(1).alias("__hit"))
    joined = pairs.join(listed, "transaction_id", "left")
    cust = F.col("__cust")
    same = cust.isNotNull() & (cust == F.col("customer_id"))
    return joined.groupBy("transaction_id", "customer_id").agg(
        F.first("listings").alias("listings"),
        F.count_if(same).alias("matched_rows"),
        F.count_if(F.col("__hit").isNotNull() & ~F.coalesce(same, F.lit(False)))
        .alias("other_rows"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality line per column of every raw table."""
    t = load_tables(spark, tables_dir, RAW_TABLES)
    return _union([prof.quality_report(t[n], n) for n in RAW_TABLES])


def orphan_keys(spark: SparkSession, tables_dir: str,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows on each side of a relation that find no partner, after de-duplication."""
    t = {n: deduplicate(df) for n, df in load_tables(spark, tables_dir, SOURCE_TABLES).items()}
    checks = [
        ("tx_location", "transactions", "locations", "transaction_id"),
        ("tx_flag", "transactions", "flags", "transaction_id"),
        ("tx_time", "transactions", "time_table", "transaction_id"),
        ("tx_device", "transactions", "devices", "device_id"),
        ("tx_customer", "transactions", "customers", "customer_id"),
        ("location_tx", "locations", "transactions", "transaction_id"),
        ("flag_tx", "flags", "transactions", "transaction_id"),
        ("time_tx", "time_table", "transactions", "transaction_id"),
    ]
    parts = []
    for name, side, other, key in checks:
        keys = (t[other].select(key).where(F.col(key).isNotNull()).distinct()
                .withColumn("__found", F.lit(1)))
        checked = join_small(t[side].select(key), keys, key, "left", max_broadcast_rows)
        parts.append(checked.agg(
            F.count(F.lit(1)).alias("rows_checked"),
            F.count_if(F.col("__found").isNull()).alias("without_match"),
        ).select(F.lit(name).alias("check"), "rows_checked", "without_match"))
    return _union(parts)


def prepared_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of the id columns of the prepared table, and its repeated rows."""
    prepared = prepared_transactions(spark, tables_dir)
    uniq = prof.uniqueness_report(prepared, ["transaction_id", "customer_id", "device_id"])
    dup = prof.duplicate_row_count(prepared).first()["surplus"]
    return uniq.withColumn("duplicated_rows", F.lit(dup).cast("bigint"))


def creditcard_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column count, NULLs, mean, spread, exact quartiles and range of creditcard."""
    return prof.describe(read_table(spark, tables_dir, "creditcard"), CREDITCARD_COLUMNS,
                         with_nulls=True)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of the high-cardinality id and text columns."""
    t = load_tables(spark, tables_dir, ["transactions", "locations"])
    return prof.approx_distinct(t["transactions"], "transactions",
                                ["transaction_id", "customer_id", "device_id"]).unionByName(
        prof.approx_distinct(t["locations"], "locations",
                             ["transaction_id", "ip_address", "merchant"]))


def fraud_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per value of each prepared category (NULL its own value)."""
    prepared = prepared_transactions(spark, tables_dir).where(F.col("Class").isNotNull())
    cols = ["merchant_country", "customer_country", "city", "merchant", "channel",
            "device_type", "browser"]
    long = prof.long_values(prepared, cols, ids=["Class"], dtype="string")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Class") == 1).alias("frauds"),
    ).select("column_name", "value", "rows", "frauds",
             (F.col("frauds") / F.col("rows")).alias("fraud_rate"))


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per hour of day (UTC) and channel; a NULL hour or channel is its own group."""
    prepared = prepared_transactions(spark, tables_dir).where(F.col("Class").isNotNull())
    hour = F.pmod(F.floor(F.unix_seconds("tx_time") / 3600), F.lit(24)).cast("int")
    return prepared.groupBy(hour.alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Class") == 1).alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("rows"))


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from payment to arrival per channel: range and high quantiles.

    Shows how late a stream's detail rows may come, which its lateness bound must cover.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("tx_time")
    delays = read_table(spark, tables_dir, "time_table").select("channel", (micros / 1e6).alias("delay"))
    names = ["p50", "p90", "p99", "p999"]
    quantiles = exact_quantiles(delays, ["channel"], "delay", [0.5, 0.9, 0.99, 0.999], names).withColumnRenamed("channel", "of")
    totals = delays.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay").isNull()).alias("without_delay"),
        F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"))
    return totals.join(F.broadcast(quantiles), F.col("channel").eqNullSafe(F.col("of")), "left").select(
        "channel", "rows", "without_delay", "min_delay", *names, "max_delay")


JOINED_NUMERIC = NUMERIC_FEATURES + ["age", "credit_score"]


def joined_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of payments joined to locations and customers, over all rows."""
    with Scratch(spark, "joined-box-stats") as scratch:
        joined = scratch.save(integrated_three(spark, tables_dir).select(*JOINED_NUMERIC), "joined")
        return prof.overall_box_stats(joined, JOINED_NUMERIC).checkpoint()


CUBE_DIMENSIONS = ["day", "merchant_country", "channel"]
CUBE_PAYMENT = ["transaction_id", "Amount", "Class", "is_flagged"]
# Prepared rows that one task breaks down into cells. Each gives eight entries of payments and of customers.
CUBE_TASK_ROWS = 50_000


def cube_cells(rows: DataFrame, tasks: int) -> DataFrame:
    """One row per payment and one per customer of every cell, told apart by ``is_payment``.

    Rows are spread over ``tasks`` by payment and by customer before they are broken down, so a
    task finds repeats among its own rows only. Tasks merged by their compressed size would
    hold far more entries, as those of customers compress well.
    """
    subsets = [[d for i, d in enumerate(CUBE_DIMENSIONS) if bits >> i & 1] for bits in range(8)]
    cell = F.explode(F.array(*[F.struct(F.lit(",".join(chosen)).alias("dimensions"), *[
        (F.col(d) if d in chosen else F.lit(None).cast(rows.schema[d].dataType)).alias(d) for d in CUBE_DIMENSIONS])
        for chosen in subsets])).alias("cell")
    payments = (rows.repartition(tasks, "transaction_id").select(cell, *CUBE_PAYMENT).groupBy("cell", *CUBE_PAYMENT)
                .agg(F.lit(None).cast(rows.schema["customer_id"].dataType).alias("customer_id"), F.lit(True).alias("is_payment")))
    # A customer with very many payments has few places, which are found in several tasks.
    places = [*CUBE_DIMENSIONS, "customer_id"]
    customers = (rows.select(*places).repartition(tasks, *places).distinct().repartition(tasks, "customer_id")
                 .select(cell, "customer_id").groupBy("cell", "customer_id").agg(F.lit(False).alias("is_payment")))
    return payments.unionByName(customers, allowMissingColumns=True)


def fraud_loss_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, customers and fraud losses by day, merchant country and channel, with all subtotals.

    ``dimensions`` names those that a row is broken down by, so a NULL value differs from a
    subtotal. Rows that joins multiplied count as one payment within each group.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("tx_time") / 86_400).cast("int"))
    amount = F.coalesce("Amount", F.lit(0.0))
    fraud = F.col("is_payment") & (F.col("Class") == 1)
    with Scratch(spark, "loss-cube") as scratch:
        rows = scratch.save(prepared_transactions(spark, tables_dir).select(
            day.alias("day"), "merchant_country", "channel", "customer_id", *CUBE_PAYMENT).distinct(), "rows")
        return cube_cells(rows, max(1, -(-rows.count() // CUBE_TASK_ROWS))).groupBy("cell").agg(
            F.count_if("is_payment").alias("payments"), F.count("customer_id").alias("customers"),
            F.sum(amount).alias("amount"), F.count_if(fraud).alias("frauds"),
            F.sum(F.when(fraud, amount).otherwise(0.0)).alias("fraud_amount"),
            F.sum(F.when(fraud & (F.col("is_flagged") == 0), amount).otherwise(0.0)).alias("missed_fraud_amount"),
        ).select("cell.*", "payments", "customers", "amount", "frauds", "fraud_amount", "missed_fraud_amount").checkpoint()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above. Each reads the raw tables as
# views named after them, normalized by ``INGESTED_VIEWS_SQL``.

def _q(c: str) -> str:
    return f'"{c}"'


def _per_column_sql(template: str, tables=RAW_TABLES) -> str:
    parts = []
    for t in tables:
        for i, f in enumerate(SCHEMAS[t].fields):
            parts.append(template.format(t=t, c=_q(f.name), name=f.name, pos=i + 1,
                                         typ=f.dataType.simpleString()))
    return "\nUNION ALL ".join(parts)


SCHEMA_PROFILE_SQL = INGESTED_VIEWS_SQL + "\n" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{name}' AS column_name, CAST({pos} AS INTEGER) AS position, "
    "'{typ}' AS data_type, count({c}) AS non_null, count(*) AS rows FROM {t}_i")

NULL_COUNTS_SQL = INGESTED_VIEWS_SQL + "\n" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{name}' AS column_name, "
    "count(*) - count({c}) AS null_count FROM {t}_i")

TABLE_SHAPE_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows, CAST({len(SCHEMAS[t].fields)} AS INTEGER)"
     f" AS columns FROM {t}_i" for t in RAW_TABLES]
    + [f"SELECT 'prepared', count(*), CAST(56 AS INTEGER) FROM ({PREPARED_SELECT_SQL}) p"])

_DESCRIBE_COLUMN = (
    "SELECT '{name}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    "stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25, "
    "quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max "
    "FROM {t}_i")

DESCRIBE_NUMERIC_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    _DESCRIBE_COLUMN.format(name=c, c=_q(c), t="transactions") for c in TRANSACTION_NUMERIC)

CREDITCARD_PROFILE_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS count, "
    f"count(*) - count({_q(c)}) AS nulls, avg({_q(c)}) AS mean, "
    f"stddev_samp({_q(c)}) AS std, min({_q(c)})::DOUBLE AS min, "
    f"quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50, "
    f"quantile_cont({_q(c)}, 0.75) AS q75, max({_q(c)})::DOUBLE AS max FROM creditcard_i"
    for c in CREDITCARD_COLUMNS)

DUPLICATE_KEY_COUNT_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"(count(*) - count(DISTINCT {k}) - CASE WHEN count({k}) < count(*) THEN 1 ELSE 0 END)"
    f"::BIGINT AS surplus FROM {t}_i"
    for t, k in [("transactions", "transaction_id"), ("locations", "transaction_id"),
                 ("flags", "transaction_id"), ("time_table", "transaction_id"),
                 ("devices", "device_id"), ("customers", "customer_id"),
                 ("denied_pairs", "transaction_id")])

DUPLICATE_ROW_COUNT_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}_i) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}_i)) AS surplus" for t in RAW_TABLES)

UNIQUENESS_REPORT_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct, "
    f"100.0 * count(DISTINCT {c}) / count(*) AS percent FROM transactions_i"
    for c in ["transaction_id", "customer_id", "device_id"])

VALUE_COUNTS_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM locations_i "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in ["country", "city", "merchant"])

CLASS_BALANCE_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, Class, count(*) AS rows, "
    f"count(*) / (SELECT count(*) FROM {t}_i) AS share FROM {t}_i GROUP BY Class"
    for t in ["transactions", "creditcard"])

CROSSTAB_BY_CLASS_SQL = INGESTED_VIEWS_SQL + f""",
prepared AS ({PREPARED_SELECT_SQL})
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count_if(Class = 0) AS genuine, "
    f"count_if(Class = 1) AS fraud FROM prepared WHERE {c} IS NOT NULL AND Class IS NOT NULL "
    f"GROUP BY {c}" for c in ["merchant_country", "customer_country", "city"])

DISTINCT_VALUES_SQL = INGESTED_VIEWS_SQL + "\n" + "SELECT column_name, position, value FROM (" + \
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY v.{c} ASC NULLS FIRST) "
        f"AS INTEGER) AS position, v.{c} AS value FROM (SELECT DISTINCT {c} FROM locations_i) v"
        for c in ["country", "city", "zip_code"]) + ") WHERE position <= 10"

CONSTANT_COLUMNS_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(DISTINCT {_q(f.name)}) AS distinct_non_null, "
    f"count(DISTINCT {_q(f.name)}) <= 1 AS is_constant FROM {t}_i"
    for t in ["transactions", "creditcard"] for f in SCHEMAS[t].fields
    if f.dataType.simpleString() in ("double", "bigint"))

_IQR_COLUMN = (
    "SELECT '{name}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, "
    "q3 + 1.5 * (q3 - q1) AS upper, "
    "(SELECT count(*) FROM transactions_i WHERE {c} < q1 - 1.5 * (q3 - q1) "
    "OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers FROM ("
    "SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM transactions_i)")

IQR_OUTLIERS_SQL = INGESTED_VIEWS_SQL + ",\nfences AS (" + "\nUNION ALL ".join(
    _IQR_COLUMN.format(name=c, c=_q(c)) for c in NUMERIC_FEATURES) + """)
SELECT column_name, q1, q3, lower, upper, outliers,
       100.0 * outliers / (SELECT count(*) FROM transactions_i) AS percent FROM fences"""

TOP_OUTLIER_FEATURES_SQL = IQR_OUTLIERS_SQL.replace(
    "SELECT column_name, q1, q3, lower, upper, outliers,\n       100.0 * outliers / "
    "(SELECT count(*) FROM transactions_i) AS percent FROM fences",
    "SELECT column_name, rank, outliers, percent FROM (SELECT column_name, outliers, "
    "100.0 * outliers / (SELECT count(*) FROM transactions_i) AS percent, "
    "CAST(row_number() OVER (ORDER BY 100.0 * outliers / (SELECT count(*) FROM "
    "transactions_i) DESC, column_name) AS INTEGER) AS rank FROM fences) WHERE rank <= 15")

HISTOGRAM_SQL = INGESTED_VIEWS_SQL + ",\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_q(c)} AS v FROM transactions_i WHERE {_q(c)} IS NOT NULL"
    for c in NUMERIC_FEATURES) + """),
rng AS (SELECT column_name,
          CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
          CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM long GROUP BY column_name),
bins AS (SELECT column_name, lo, (hi - lo) / 25 AS width, b FROM rng,
         range(1, 26) t(b)),
counts AS (SELECT l.column_name,
             least(CAST(floor((l.v - r.lo) / ((r.hi - r.lo) / 25)) AS BIGINT) + 1, 25) AS b,
             count(*) AS n
           FROM long l JOIN rng r USING (column_name) GROUP BY ALL)
SELECT bins.column_name, CAST(bins.b AS INTEGER) AS bin, lo + (bins.b - 1) * width AS lower,
       lo + bins.b * width AS upper, coalesce(counts.n, 0) AS count
FROM bins LEFT JOIN counts ON counts.column_name = bins.column_name AND counts.b = bins.b"""

BOX_STATS_SQL = INGESTED_VIEWS_SQL + ",\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, Class, {_q(c)} AS v FROM transactions_i "
    f"WHERE {_q(c)} IS NOT NULL AND Class IS NOT NULL" for c in NUMERIC_FEATURES) + """),
q AS (SELECT column_name, Class, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name, Class)
SELECT q.column_name, q.Class, q.q1, q.median, q.q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (column_name, Class)
GROUP BY q.column_name, q.Class, q.q1, q.median, q.q3"""

DENSITY_CURVE_SQL = INGESTED_VIEWS_SQL + """,
vals AS (SELECT Amount AS x FROM transactions_i WHERE Amount IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo,
         max(x) AS hi FROM vals),
grid AS (SELECT p AS point, CASE WHEN p = 200 THEN hi ELSE lo + (p - 1) * (hi - lo) / 199 END AS g,
           n, h FROM st, range(1, 201) t(p))
SELECT CAST(point AS INTEGER) AS point, g AS x,
       sum(exp(-0.5 * ((g - x) / h) * ((g - x) / h))) / sqrt(2 * pi()) / (n * h) AS density
FROM grid, vals GROUP BY point, g, n, h"""

MISSINGNESS_MAP_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT CAST(floor(Time / 3600) AS BIGINT) AS bucket, '{c}' AS column_name, "
    f"count(*) AS rows, (count(*) - count({_q(c)})) / count(*) AS null_rate FROM creditcard_i "
    f"GROUP BY 1" for c in NUMERIC_FEATURES + ["Class"])

CORRELATION_MATRIX_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count({_q(a)} + {_q(b)}) AS n, "
    f"CASE WHEN count({_q(a)} + {_q(b)}) >= 2 "
    f"AND var_pop(CASE WHEN {_q(b)} IS NOT NULL THEN {_q(a)} END) > 0 "
    f"AND var_pop(CASE WHEN {_q(a)} IS NOT NULL THEN {_q(b)} END) > 0 "
    f"THEN corr({_q(a)}, {_q(b)}) END AS r FROM transactions_i"
    for a in TRANSACTION_NUMERIC for b in TRANSACTION_NUMERIC)

TARGET_CORRELATION_SQL = INGESTED_VIEWS_SQL + ",\nrs AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN "
    f"var_pop(CASE WHEN Class IS NOT NULL THEN {_q(c)} END) > 0 AND "
    f"var_pop(CASE WHEN {_q(c)} IS NOT NULL THEN Class END) > 0 "
    f"THEN corr({_q(c)}, Class) END AS r FROM transactions_i" for c in NUMERIC_FEATURES) + """)
SELECT column_name, r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM rs"""

DUPLICATE_KEY_ROWS_SQL = INGESTED_VIEWS_SQL + """
SELECT t.*, c.occurrences FROM transactions_i t
JOIN (SELECT transaction_id, count(*) AS occurrences FROM transactions_i
      GROUP BY transaction_id HAVING count(*) > 1) c USING (transaction_id)"""

CONFLICTS_WITH_MATCH_SQL = INGESTED_VIEWS_SQL + """,
tx AS (SELECT DISTINCT * FROM transactions_i),
shared AS (SELECT * FROM tx WHERE transaction_id IN (
  SELECT transaction_id FROM tx GROUP BY transaction_id HAVING count(*) > 1))
SELECT s.*, c.name, c.age, c.email, c.phone, c.country, c.credit_score, c.join_date
FROM shared s JOIN customers_i c ON c.customer_id = s.customer_id"""

LINK_ON_VALUE_SQL = INGESTED_VIEWS_SQL + """
SELECT t.transaction_id, c.Time, t.V2, t.Amount AS Amount_x, c.Amount AS Amount_y,
       t.Class AS Class_x, c.Class AS Class_y
FROM transactions_i t JOIN creditcard_i c ON t.V2 = c.V2"""

_SHARED = ", ".join(_q(c) for c in TRANSACTION_NUMERIC)
COMPARE_TABLES_SQL = INGESTED_VIEWS_SQL + f""",
l AS (SELECT {_SHARED}, count(*) AS n FROM transactions_i GROUP BY ALL),
r AS (SELECT {_SHARED}, count(*) AS n FROM creditcard_i GROUP BY ALL),
j AS (SELECT coalesce(l.n, 0) AS ln, coalesce(r.n, 0) AS rn FROM l FULL JOIN r ON """ + \
    " AND ".join(f"l.{_q(c)} IS NOT DISTINCT FROM r.{_q(c)}" for c in TRANSACTION_NUMERIC) + """)
SELECT CAST(sum(ln) AS BIGINT) AS rows_left, CAST(sum(rn) AS BIGINT) AS rows_right,
       CAST(sum(greatest(ln - rn, 0)) AS BIGINT) AS unmatched_left,
       CAST(sum(greatest(rn - ln, 0)) AS BIGINT) AS unmatched_right,
       sum(greatest(ln - rn, 0)) = 0 AND sum(greatest(rn - ln, 0)) = 0 AS same FROM j"""

EXTRACT_DRIFT_REPORT_SQL = INGESTED_VIEWS_SQL + ",\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_q(c)} AS v, {side} AS l FROM {table}_i"
    for c in NUMERIC_FEATURES for table, side in (("transactions", 1), ("creditcard", 0))) + """),
totals AS (SELECT column_name, count_if(l = 1 AND v IS NOT NULL) AS nl, count_if(l = 0 AND v IS NOT NULL) AS nr
           FROM long GROUP BY column_name),
points AS (SELECT column_name, v, sum(sum(l)) OVER w AS l, sum(sum(1 - l)) OVER w AS r
           FROM long WHERE v IS NOT NULL GROUP BY column_name, v WINDOW w AS (PARTITION BY column_name ORDER BY v)),
found AS (SELECT t.column_name, t.nl, t.nr, max(abs(p.l / nullif(t.nl, 0) - p.r / nullif(t.nr, 0))) AS ks
          FROM totals t LEFT JOIN points p USING (column_name) GROUP BY t.column_name, t.nl, t.nr)
SELECT column_name, nl AS transactions_values, nr AS creditcard_values, ks,
       CAST(row_number() OVER (ORDER BY ks DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM found"""

TOP_CATEGORIES_SQL = INGESTED_VIEWS_SQL + """
SELECT merchant, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT merchant, count(*) AS count,
         row_number() OVER (ORDER BY count(*) DESC, merchant) AS rank
  FROM locations_i WHERE merchant IS NOT NULL GROUP BY merchant) WHERE rank <= 20"""

IMPUTE_MEAN_SQL = INGESTED_VIEWS_SQL + ",\nm AS (SELECT " + ", ".join(
    f"avg({_q(c)}) AS {_q(c)}" for c in NUMERIC_FEATURES) + " FROM transactions_i)\n" \
    "SELECT t.transaction_id, " + \
    ", ".join(f"coalesce(t.{_q(c)}, m.{_q(c)}) AS {_q(c)}" for c in NUMERIC_FEATURES) + \
    ", t.Class, t.customer_id, t.device_id FROM transactions_i t, m " \
    "WHERE t.Class IS NOT NULL AND t.customer_id IS NOT NULL"

DENYLIST_HITS_SQL = INGESTED_VIEWS_SQL + """
SELECT d.transaction_id, d.customer_id, d.listings,
  (SELECT count(*) FROM transactions_i t WHERE t.transaction_id = d.transaction_id
     AND t.customer_id = d.customer_id) AS matched_rows,
  (SELECT count(*) FROM transactions_i t WHERE t.transaction_id = d.transaction_id
     AND (t.customer_id IS NULL OR t.customer_id <> d.customer_id)) AS other_rows
FROM (SELECT transaction_id, customer_id, count(*) AS listings FROM denied_pairs_i
      GROUP BY ALL) d"""

ORPHAN_KEYS_REPORT_SQL = INGESTED_VIEWS_SQL + """,
tx AS (SELECT DISTINCT * FROM transactions_i), lo AS (SELECT DISTINCT * FROM locations_i),
fl AS (SELECT DISTINCT * FROM flags_i), tt AS (SELECT DISTINCT * FROM time_table_i),
dv AS (SELECT DISTINCT * FROM devices_i), cu AS (SELECT DISTINCT * FROM customers_i)
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS check, count(*) AS rows_checked, "
    f"count_if(NOT EXISTS (SELECT 1 FROM {o} WHERE {o}.{k} = {s}.{k})) AS without_match "
    f"FROM {s}"
    for name, s, o, k in [
        ("tx_location", "tx", "lo", "transaction_id"), ("tx_flag", "tx", "fl", "transaction_id"),
        ("tx_time", "tx", "tt", "transaction_id"), ("tx_device", "tx", "dv", "device_id"),
        ("tx_customer", "tx", "cu", "customer_id"), ("location_tx", "lo", "tx", "transaction_id"),
        ("flag_tx", "fl", "tx", "transaction_id"), ("time_tx", "tt", "tx", "transaction_id")])

FRAUD_RATE_BY_SEGMENT_SQL = INGESTED_VIEWS_SQL + f""",
prepared AS (SELECT * FROM ({PREPARED_SELECT_SQL}) p WHERE Class IS NOT NULL)
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, count_if(Class = 1) AS frauds, "
    f"count_if(Class = 1) / count(*) AS fraud_rate FROM prepared GROUP BY {c}"
    for c in ["merchant_country", "customer_country", "city", "merchant", "channel",
              "device_type", "browser"])

MISSING_REPORT_SQL = INGESTED_VIEWS_SQL + f""",
merged AS ({INTEGRATED_SIX_SELECT_SQL})
SELECT column_name, missing, 100.0 * missing / (SELECT count(*) FROM merged) AS percent FROM (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({_q(c)}) AS missing FROM merged"
    for c in (SCHEMAS["transactions"].fieldNames()
              + ["ip_address", "country_x", "city", "zip_code", "merchant", "is_flagged",
                 "rule_code", "risk_score", "tx_time", "received_at", "channel", "browser", "os",
                 "device_type", "user_agent", "first_seen", "name", "age", "email", "phone",
                 "country_y", "credit_score", "join_date"])) + ") WHERE missing > 0"

TABLE_QUALITY_REPORT_SQL = INGESTED_VIEWS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' "
    f"AS data_type, count(*) - count({_q(f.name)}) AS nulls, "
    f"count(DISTINCT {_q(f.name)}) AS distinct_non_null, "
    + (f"CAST(min({_q(f.name)}) AS DOUBLE) AS min_value, CAST(max({_q(f.name)}) AS DOUBLE) "
       f"AS max_value, " if f.dataType.simpleString() in ("double", "bigint")
       else "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, ")
    + (f"CAST(min(length({_q(f.name)})) AS INTEGER) AS min_length, "
       f"CAST(max(length({_q(f.name)})) AS INTEGER) AS max_length"
       if f.dataType.simpleString() == "string"
       else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
    + f" FROM {t}_i" for t in RAW_TABLES for f in SCHEMAS[t].fields)

PREPARED_UNIQUENESS_SQL = INGESTED_VIEWS_SQL + f""",
prepared AS ({PREPARED_SELECT_SQL}),
dup AS (SELECT (SELECT count(*) FROM prepared)
               - (SELECT count(*) FROM (SELECT DISTINCT * FROM prepared)) AS d)
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct, "
    f"100.0 * count(DISTINCT {c}) / count(*) AS percent, (SELECT d FROM dup) AS duplicated_rows "
    f"FROM prepared" for c in ["transaction_id", "customer_id", "device_id"])

TARGET_CORRELATION_EXTREMES_SQL = TARGET_CORRELATION_SQL.replace(
    "\nSELECT column_name, r,", "\n, ranked AS (SELECT column_name, r,", 1) + """)
SELECT 'top' AS end, column_name, rank AS position, r FROM ranked WHERE rank <= 15
UNION ALL
SELECT 'bottom', column_name, rank, r FROM ranked WHERE rank > (SELECT max(rank) FROM ranked) - 15"""

PREVIEW_ROWS_SQL = INGESTED_VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
       Amount ASC NULLS FIRST) AS INTEGER) AS position, * FROM transactions_i
ORDER BY transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, Amount ASC NULLS FIRST
LIMIT 5"""

FRAUD_RATE_BY_HOUR_SQL = INGESTED_VIEWS_SQL + f"""
SELECT CAST(hour(tx_time) AS INTEGER) AS hour, channel, count(*) AS rows, count_if(Class = 1) AS frauds,
       count_if(Class = 1) / count(*) AS fraud_rate
FROM ({PREPARED_SELECT_SQL}) p WHERE Class IS NOT NULL GROUP BY ALL"""

ARRIVAL_DELAY_REPORT_SQL = INGESTED_VIEWS_SQL + """,
delays AS (SELECT channel, (epoch_us(received_at) - epoch_us(tx_time)) / 1e6 AS delay FROM time_table_i)
SELECT channel, count(*) AS rows, count(*) - count(delay) AS without_delay, min(delay) AS min_delay,
       quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.9) AS p90, quantile_cont(delay, 0.99) AS p99,
       quantile_cont(delay, 0.999) AS p999, max(delay) AS max_delay
FROM delays GROUP BY channel"""

JOINED_BOX_STATS_SQL = "WITH joined AS (" + INTEGRATED_THREE_SQL + "),\nlong AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS DOUBLE) AS v FROM joined" for c in JOINED_NUMERIC) + """),
q AS (SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name)
SELECT q.column_name, q.n AS count, q.q1, q.median, q.q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (column_name) GROUP BY q.column_name, q.n, q.q1, q.median, q.q3"""


def _cube_cell_sql(chosen: list[str]) -> str:
    cell = ", ".join(f"{d if d in chosen else 'NULL'} AS {d}" for d in CUBE_DIMENSIONS)
    return f"""
SELECT '{",".join(chosen)}' AS dimensions, a.day, a.merchant_country, a.channel, payments, customers, amount, frauds,
       fraud_amount, missed_fraud_amount
FROM (SELECT day, merchant_country, channel, count(*) AS payments, coalesce(sum(Amount), 0) AS amount,
             count(*) FILTER (Class = 1) AS frauds, coalesce(sum(Amount) FILTER (Class = 1), 0) AS fraud_amount,
             coalesce(sum(Amount) FILTER (Class = 1 AND is_flagged = 0), 0) AS missed_fraud_amount
      FROM (SELECT DISTINCT {cell}, transaction_id, Amount, Class, is_flagged FROM p) GROUP BY ALL) a
JOIN (SELECT day, merchant_country, channel, count(DISTINCT customer_id) AS customers
      FROM (SELECT {cell}, customer_id FROM p) GROUP BY ALL) b
  ON a.day IS NOT DISTINCT FROM b.day AND a.merchant_country IS NOT DISTINCT FROM b.merchant_country
 AND a.channel IS NOT DISTINCT FROM b.channel"""


FRAUD_LOSS_CUBE_SQL = INGESTED_VIEWS_SQL + f""",
p AS (SELECT CAST(tx_time AS DATE) AS day, * FROM ({PREPARED_SELECT_SQL}) q)""" + "\nUNION ALL ".join(
    _cube_cell_sql([d for i, d in enumerate(CUBE_DIMENSIONS) if bits >> i & 1]) for bits in range(8))
