"""Per-row group features and fitted encoders.

Group features (counts and means per country, city, merchant, device or
customer) are computed with ``groupBy`` and joined back, never with a window
partitioned by the key: a window would send every row of a hot key (one
merchant or customer can hold a tenth of all rows) through one task, while the
aggregation combines map-side and the join back is a broadcast once the
per-key table's measured size is small. Rows whose key is
NULL find no group and get NULL.

Rare-value buckets keep a few values and test them with ``isin``. Ordinal codes come from a
vocabulary of any size, which is a table that rows are joined to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.functions.columns import days_between, strict_iso_date
from fraudframe.operators.joins import DEFAULT_BROADCAST_ROWS, join_small
from fraudframe.session import ensure_checkpoint_dir


def group_stats(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """One row per non-NULL key combination with the named aggregates."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def join_back(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-key table back onto the rows it was aggregated from.

    The per-key table is built first and measured. A small one is broadcast, so
    the rows are not shuffled by keys as few and as hot as countries; a larger one
    joins by sort-merge, where skewed (hot-key) partitions of the rows are split.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return join_small(df, stats.checkpoint(), keys, "left")


def attach_stats(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Add per-group aggregates to every row (NULL for a NULL key)."""
    return join_back(df, group_stats(df, keys, aggs), keys)


def group_count(df: DataFrame, keys: Sequence[str], counted: str, name: str) -> DataFrame:
    """Rows of the group with a non-NULL ``counted`` value."""
    return attach_stats(df, keys, {name: F.count(F.col(counted))})


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Mean of the non-NULL ``value`` over the group."""
    return attach_stats(df, keys, {name: F.avg(F.col(value))})


def nested_count_mean(df: DataFrame, outer: str, inner: str, counted: str,
                      name: str) -> DataFrame:
    """Row-weighted mean, over the rows of each ``outer`` group, of the inner count.

    The inner count is the rows with non-NULL ``counted`` in the row's
    (outer, inner) group; rows with a NULL inner key carry no count and are
    skipped. Computed from the per-(outer, inner) table as
    ``sum(rows * count) / sum(rows)``, which equals the per-row mean.
    """
    inner_stats = group_stats(df, [outer, inner], {
        "__rows": F.count(F.lit(1)), "__cnt": F.count(F.col(counted))})
    outer_stats = inner_stats.groupBy(outer).agg(
        (F.sum(F.col("__rows") * F.col("__cnt")) / F.sum("__rows")).alias(name))
    return join_back(df, outer_stats, [outer])


def location_counts(df: DataFrame, country: str, city: str, merchant: str,
                    counted: str = "transaction_id",
                    merchant_aggs: Mapping[str, Column] | None = None) -> DataFrame:
    """Country, city and merchant transaction counts and the mean city count.

    Statistics sharing a key travel in one per-key table: the country count
    and the row-weighted mean city count join back together, and extra
    per-merchant aggregates (``merchant_aggs``) join with the merchant count.
    """
    city_stats = group_stats(df, [country, city], {
        "city_transaction_count": F.count(F.col(counted)), "__rows": F.count(F.lit(1))})
    country_stats = group_stats(df, [country], {
        "country_transaction_count": F.count(F.col(counted))})
    nested = city_stats.groupBy(country).agg(
        (F.sum(F.col("__rows") * F.col("city_transaction_count")) / F.sum("__rows"))
        .alias("avg_city_transactions_per_country"))
    country_stats = country_stats.join(nested, country, "left")
    out = join_back(df, country_stats.select(country, "country_transaction_count",
                                             "avg_city_transactions_per_country"), [country])
    out = join_back(out, city_stats.drop("__rows"), [country, city])
    aggs = {"merchant_transaction_count": F.count(F.col(counted))}
    aggs.update(merchant_aggs or {})
    out = join_back(out, group_stats(df, [merchant], aggs), [merchant])
    order = df.columns + ["country_transaction_count", "city_transaction_count",
                          "avg_city_transactions_per_country", "merchant_transaction_count"]
    return out.select(*order, *[c for c in (merchant_aggs or {})])


def latest_value(df: DataFrame, col: Column):
    """The largest value of an expression over all rows (one scalar)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def days_since_latest(df: DataFrame, date_text: str, out: str) -> DataFrame:
    """Whole days from each strict ISO date to the latest such date in ``df``."""
    day = strict_iso_date(date_text)
    latest = latest_value(df, day)
    if latest is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    return df.withColumn(out, days_between(day, F.lit(latest)))


def activity_before(payments: DataFrame, key: str, time: str, amount: str, hours: int = 24) -> DataFrame:
    """What each ``key`` did strictly before each of its moments, itself a moment of ``payments``.

    Returns ``key``, ``micros`` (the moment), ``recent_count`` and ``recent_amount`` of payments
    at most ``hours`` earlier, and ``last_micros``, the latest earlier moment of any age. Sums are
    differences of running totals. These are taken within days and joined by the totals of
    earlier days, so a task sorts a day of a key, never all of a busy one.
    """
    span, day = hours * 3_600_000_000, 86_400_000_000
    moments = (payments.where(F.col(time).isNotNull())
               .groupBy(key, F.unix_micros(time).alias("micros"))
               .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col(amount).cast("decimal(28,6)")), F.lit(0)).alias("sum")))
    nothing = {"n": F.lit(0), "sum": F.lit(0), "paid": F.lit(None)}
    points = moments.withColumns({"at": F.col("micros"), "paid": F.col("micros")})
    points = points.unionByName(points.withColumns({"at": F.col("micros") - span, **nothing}))
    points = points.withColumn("day", F.floor(F.col("at") / day))
    earlier = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = points.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.max("paid").alias("paid")).select(
        key, "day", F.sum("n").over(days).alias("n0"), F.sum("sum").over(days).alias("sum0"), F.max("paid").over(days).alias("paid0"))

    def total(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(name + "0", F.lit(0))

    here = points.select(key, "micros", "day", F.col("at").alias("point"), F.sum("n").over(earlier).alias("n"),
                         F.sum("sum").over(earlier).alias("sum"), F.max("paid").over(earlier).alias("paid"))
    now = F.when(F.col("point") == F.col("micros"), 1).otherwise(-1)
    return here.join(before, [key, "day"]).groupBy(key, "micros").agg(
        F.sum(now * total("n")).alias("recent_count"), F.sum(now * total("sum")).cast("double").alias("recent_amount"),
        F.max(F.when(now == 1, F.coalesce("paid", "paid0"))).alias("last_micros"))


def fit_top_values(df: DataFrame, cols: Sequence[str], top: int = 20) -> dict[str, list | None]:
    """For each column with more than ``top`` distinct non-NULL values, its ``top``
    most frequent values (ties by value); ``None`` for columns left as they are.
    """
    from fraudframe.operators.profiling import long_values

    long = long_values(df, cols, dtype="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    ranked = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= top + 1)
    kept: dict[str, list] = {c: [] for c in cols}
    for row in ranked.collect():
        kept[row["column_name"]].append((row["rk"], row["value"]))
    out: dict[str, list | None] = {}
    for c in cols:
        vals = [v for _, v in sorted(kept[c])]
        out[c] = vals[:top] if len(vals) > top else None
    return out


def apply_top_values(df: DataFrame, kept: Mapping[str, list | None],
                     other: str = "Other") -> DataFrame:
    """Replace values outside the kept list (NULL included) by ``other``."""
    exprs = {}
    for c, values in kept.items():
        if values is not None:
            exprs[c] = F.when(F.col(c).isin(*values), F.col(c)).otherwise(F.lit(other))
    return df.withColumns(exprs) if exprs else df


def fit_vocabulary(df: DataFrame, col: str, code: str) -> DataFrame:
    """Distinct non-NULL values of a category with their codes 0, 1, ... in code point order.

    The values are sorted in ranges by separate tasks; a range's codes start after the values
    of all ranges before it. So a category may have any number of values.
    """
    distinct = df.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull()).distinct()
    # Row numbers of the ranges, written down once so that the ranges cannot change.
    ranged = (distinct.repartitionByRange(col).sortWithinPartitions(col)
              .select(col, F.monotonically_increasing_id().alias("__at")).checkpoint())
    ranged = ranged.select(col, F.shiftright("__at", 33).alias("__range"), F.col("__at").bitwiseAND((1 << 33) - 1).alias("__at"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return ranged.join(F.broadcast(starts), "__range").select(col, (F.col("__start") + F.col("__at")).alias(code))


def ordinal_codes(df: DataFrame, col: str, vocab: DataFrame, code: str,
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Code of each value in a fitted vocabulary; -1 if unseen, NULL if NULL."""
    joined = join_small(df, vocab.withColumnRenamed(vocab.columns[0], col).select(col, code),
                        [col], "left", max_rows)
    return joined.withColumn(code, F.when(F.col(col).isNull(), F.lit(None).cast("bigint"))
                             .otherwise(F.coalesce(F.col(code), F.lit(-1).cast("bigint"))))


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Mean and population standard deviation of each column (one pass)."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def apply_standardizer(df: DataFrame, params: Mapping[str, tuple]) -> DataFrame:
    """``(x - mean) / std``, or ``x - mean`` when std is 0; NULL stays NULL."""
    exprs = {}
    for c, (mean, std) in params.items():
        x = F.col(c).cast("double")
        if mean is None:
            exprs[c] = x
        else:
            exprs[c] = (x - F.lit(mean)) / F.lit(std if std else 1.0)
    return df.withColumns(exprs)
