"""Profiling reports: counts, gaps, spreads, shapes and correlations.

Reports over many columns go long-form (``unpivot`` to one row per value) so a
single aggregation covers every column and the plan does not grow with the
column count. Aggregations combine partially inside each input partition and
shuffle only per-column partial results. Results are bounded by the number of
columns (or columns times bins), never by the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudframe.operators.ordered import assign_buckets, buckets_for, exact_quantiles


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                name: str = "column_name", value: str = "value",
                dtype: str = "double") -> DataFrame:
    """One row per (row, column): ``ids``, the column name and its value."""
    casted = df.select(*ids, *[F.col(c).cast(dtype).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose type is numeric, less an exclusion list."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the numeric (``kind='numeric'``) or text columns, less ``exclude``."""
    cols = numeric_columns(df, exclude) if kind == "numeric" else string_columns(df, exclude)
    return df.select(*cols)


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column, for many columns in one shuffle.

    Several ``count_distinct`` in one aggregation make Spark copy every row
    once per column before aggregating; going long-form instead shuffles each
    (column, value) pair once, after map-side combining of repeated values.
    Values compare exactly (doubles after folding -0.0 into 0.0).
    """
    cols = list(cols)
    as_text = []
    for c in cols:
        dt = df.schema[c].dataType
        x = F.col(c)
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)
        as_text.append(x.cast("string").alias(c))
    long = df.select(*as_text).unpivot([], cols, "column_name", "value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("__n"))
    counted = per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Position, name, type and non-NULL count of each column, with the row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("s")
    return counts.select(F.col("__rows").alias("rows"), stack).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.position",
        "s.data_type", "s.non_null", "rows")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """NULL values per column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}")
                      for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, f in enumerate(fields)])).alias("s")
    return counts.select(stack).select(F.lit(table_name).alias("table_name"),
                                       "s.column_name", "s.null_count")


def column_totals(df: DataFrame) -> DataFrame:
    """Rows, non-NULL and distinct values of every column, and the sum of their sizes.

    The size of a number is its absolute value, that of a text its number of characters; the
    sum is NULL without values. It shows whether a copy of a table lost or changed anything.
    """
    texts, sizes = [], []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        number = isinstance(field.dataType, T.NumericType)
        exact = c + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c
        texts.append(exact.cast("string"))
        sizes.append((F.abs(c) if number else F.length(c.cast("string"))).cast("double"))
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), text.alias("value"), size.alias("size"))
                      for name, text, size in zip(df.columns, texts, sizes)])
    values = (df.select(F.inline(cells)).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    there = F.col("value").isNotNull()
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_non_null"), F.sum("size").alias("total"))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL: the count and its percent of all rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}")
                      for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__n{i}").alias("missing"))
        for i, f in enumerate(fields)])).alias("s")
    return (counts.select("__rows", stack)
            .where(F.col("s.missing") > 0)
            .select("s.column_name", "s.missing",
                    (F.lit(100.0) * F.col("s.missing") / F.col("__rows")).alias("percent")))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value (NULL counts as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                       .alias("surplus"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first among fully identical rows (NULL equals NULL)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                       .alias("surplus"))


def uniqueness_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column and their percent of all rows."""
    cols = _present(df, cols)
    rows = df.agg(F.count(F.lit(1))).first()[0]
    return distinct_counts(df, cols).select(
        "column_name", "distinct",
        (F.lit(100.0) * F.col("distinct") / F.lit(rows)).alias("percent"))


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows per (column, value); NULL values are left out unless ``dropna=False``."""
    long = long_values(df, cols, dtype="string")
    if dropna:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def class_balance(df: DataFrame, table_name: str, label: str = "Class") -> DataFrame:
    """Rows per class (NULL its own class) and the class share of all rows."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(F.lit(table_name).alias("table_name"), F.col(label).alias("Class"),
                      "rows", (F.col("rows") / total).alias("share"))


def crosstab_by_class(df: DataFrame, cols: Sequence[str], label: str = "Class") -> DataFrame:
    """Genuine and fraud counts per (column, value); NULL value or label left out."""
    long = long_values(df, cols, ids=[label], dtype="string")
    long = long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 0).alias("genuine"),
        F.count_if(F.col(label) == 1).alias("fraud"))


def distinct_values(df: DataFrame, cols: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct values per column, NULL first, by code point.

    Values are made distinct first (repeats combine map-side); the row-number
    filter then lets Spark keep only each task's ``n`` smallest values per
    column before the final shuffle, so no column funnels all its values
    through one task.
    """
    long = long_values(df, cols, dtype="string").distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").isNotNull(), F.col("value"))
    return (long.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select("column_name", F.col("position").cast("int").alias("position"), "value"))


def constant_columns(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column; constant when at most one."""
    return distinct_counts(df, cols).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("distinct").alias("distinct_non_null"),
        (F.col("distinct") <= 1).alias("is_constant"))


def column_moments(long: DataFrame, by: Sequence[str] = ("column_name",)) -> DataFrame:
    """Count, NULLs, mean, sample std, min and max of a long value column."""
    v = F.col("value")
    return long.groupBy(*by).agg(
        F.count(v).alias("count"),
        F.count_if(v.isNull()).alias("nulls"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True,
             relative_error: float = 0.001, with_nulls: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column.

    ``exact`` quartiles interpolate between order statistics; otherwise
    ``percentile_approx`` gives values whose rank is within
    ``relative_error * count`` of the target, in one pass and bounded memory.
    """
    long = long_values(df, cols)
    moments = column_moments(long)
    probs, names = [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    if exact:
        qs = exact_quantiles(long, ["column_name"], "value", probs, names)
    else:
        acc = max(1, int(round(1.0 / relative_error)))
        qs = long.groupBy("column_name").agg(
            F.percentile_approx("value", probs, acc).alias("__q")).select(
            "column_name", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    out = moments.join(F.broadcast(qs), "column_name", "left")
    cols_out = ["column_name", "count"] + (["nulls"] if with_nulls else []) + [
        "mean", "std", "min", "q25", "q50", "q75", "max"]
    return out.select(*cols_out)


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartile fences and the count and percent of values strictly outside."""
    long = long_values(df, cols)
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("column_name", "q1", "q3",
                       (F.col("q1") - k * iqr).alias("lower"),
                       (F.col("q3") + k * iqr).alias("upper"))
    marked = long.join(F.broadcast(fences), "column_name", "left")
    v = F.col("value")
    return marked.groupBy("column_name").agg(
        F.first("q1").alias("q1"), F.first("q3").alias("q3"),
        F.first("lower").alias("lower"), F.first("upper").alias("upper"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"),
        F.count(F.lit(1)).alias("__rows"),
    ).select("column_name", "q1", "q3", "lower", "upper", "outliers",
             (F.lit(100.0) * F.col("outliers") / F.col("__rows")).alias("percent"))


def top_by_metric(df: DataFrame, metric: str, name: str, k: int | None = None,
                  rank: str = "rank") -> DataFrame:
    """Rank rows by ``metric`` descending (NULL last), ties by ``name``; keep top ``k``."""
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(name))
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k) if k else ranked


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 25) -> DataFrame:
    """Equal-width bin counts from min to max, empty bins included.

    The last bin holds the maximum; a constant column is widened by 0.5 each way.
    """
    long = long_values(df, cols).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("__lo0"),
                                          F.max("value").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    rng = rng.select("column_name",
                     F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("lo"),
                     F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(F.broadcast(rng), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1,
                F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "lo", "width",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _boxes(long: DataFrame, by: list[str], k: float) -> DataFrame:
    """Quartiles, whiskers and outlier count of the non-NULL ``value`` of every group."""
    long = long.where(F.col("value").isNotNull())
    qs = exact_quantiles(long, by, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumn("__lo", F.col("q1") - k * iqr).withColumn("__hi", F.col("q3") + k * iqr)
    v = F.col("value")
    return long.join(F.broadcast(fences), by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"))


def box_stats(df: DataFrame, cols: Sequence[str], by: str = "Class", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per (column, group)."""
    return _boxes(long_values(df.where(F.col(by).isNotNull()), cols, ids=[by]), ["column_name", by], k).drop("count")


def overall_box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Count, quartiles, whiskers and outlier count per column over all rows, also of empty columns."""
    boxes = _boxes(long_values(df, cols), ["column_name"], k)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(boxes, "column_name", "left").na.fill(0, ["count", "outliers"])


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth ``s * n ** (-1/5)``.

    Values are collapsed to (value, count) first. Each distinct value then
    contributes only to the grid points within 38 bandwidths of it: beyond that
    the kernel underflows to exactly 0 in double precision, so the result equals
    the full sum while no value is paired with the whole grid.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if not st["n"] or st["s"] is None or st["s"] <= 0:
        return spark.createDataFrame([], schema)
    n, lo, hi = int(st["n"]), float(st["lo"]), float(st["hi"])
    h = float(st["s"]) * n ** -0.2
    step = (hi - lo) / (points - 1)
    weighted = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    reach = 38.0 * h
    x = F.col("x")
    first = F.greatest(F.lit(1), F.ceil((x - reach - lo) / step) + 1)
    last = F.least(F.lit(points), F.floor((x + reach - lo) / step) + 1)
    spread = weighted.select(
        "x", "w", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))

    def grid_value(point):
        return F.when(point == points, F.lit(hi)).otherwise(lo + (point - 1) * F.lit(step))

    z = (grid_value(F.col("point")) - x) / h
    sums = spread.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("__s"))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    norm = 1.0 / (math.sqrt(2.0 * math.pi) * n * h)
    return grid.join(sums, "point", "left").select(
        "point", grid_value(F.col("point")).alias("x"),
        (F.coalesce(F.col("__s"), F.lit(0.0)) * F.lit(norm)).alias("density"))


def missingness_map(df: DataFrame, order_col: str, cols: Sequence[str],
                    bucket_width: float) -> DataFrame:
    """NULL share of each column in each bucket of ``floor(order_col / width)``."""
    bucketed = df.withColumn("bucket", F.floor(F.col(order_col) / bucket_width).cast("bigint"))
    agg = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("s")
    return agg.select("bucket", "rows", stack).select(
        "bucket", "s.column_name", "rows", (F.col("s.nulls") / F.col("rows")).alias("null_rate"))


PAIR_MOMENTS_SCHEMA = ("i int, j int, n bigint, sa double, sb double, qa double, "
                       "qb double, p double")


def pairwise_moments(df: DataFrame, cols: Sequence[str],
                     shifts: Sequence[float] | None = None) -> DataFrame:
    """Pairwise-complete sums for every ordered column pair (i, j).

    For rows where both columns are present: the count ``n``, the sums ``sa``
    and ``sb`` and the sums of squares ``qa`` and ``qb`` of the shifted values,
    and the sum of products ``p``. Each task turns its Arrow batches into a
    few matrix products (mask and value Gram matrices) and emits d*d partial
    rows; one small aggregation adds the partials, so the data is scanned once
    and no row is exploded into pairs. ``shifts`` (per-column constants, e.g.
    the means) are subtracted first to keep the sums numerically stable.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    d = len(cols)
    shift = np.asarray(shifts if shifts is not None else [0.0] * d, dtype="float64")
    ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")

    def partial(batches):
        acc = None
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            a0 = np.where(m > 0, x - shift, 0.0)
            part = (m.T @ m, a0.T @ m, (a0 * a0).T @ m, a0.T @ a0)
            acc = part if acc is None else tuple(u + v for u, v in zip(acc, part))
        if acc is None:
            return
        nn, s, q, pp = acc
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": nn.ravel().round().astype("int64"),
            "sa": s.ravel(), "sb": s.T.ravel(), "qa": q.ravel(), "qb": q.T.ravel(),
            "p": pp.ravel()})

    selected = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = selected.mapInPandas(partial, PAIR_MOMENTS_SCHEMA)
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                         ["n", "sa", "sb", "qa", "qb", "p"]])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns.

    NULL when fewer than two rows have both values or either side is constant
    over those rows. Symmetric by construction.
    """
    cols = list(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shifts = [means[c] if means[c] is not None else 0.0 for c in cols]
    mom = pairwise_moments(df, cols, shifts)
    n = F.col("n").cast("double")
    sxx = F.col("qa") - F.col("sa") * F.col("sa") / n
    syy = F.col("qb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("p") - F.col("sa") * F.col("sb") / n
    tiny = 1e-12
    ok = ((F.col("n") >= 2) & (sxx > tiny * F.greatest(F.col("qa"), F.lit(tiny)))
          & (syy > tiny * F.greatest(F.col("qb"), F.lit(tiny))))
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    names = F.array(*[F.lit(c) for c in cols])
    return mom.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                      F.element_at(names, F.col("j") + 1).alias("col_b"),
                      F.col("n").cast("bigint").alias("n"), r.alias("r"))


def target_correlation(df: DataFrame, features: Sequence[str], label: str = "Class") -> DataFrame:
    """Signed r of each feature with the label, ranked by |r| (NULL last)."""
    long = long_values(df, features, ids=[label]).where(
        F.col("value").isNotNull() & F.col(label).isNotNull())
    y = F.col(label).cast("double")
    means = long.groupBy("column_name").agg(F.avg("value").alias("__mx"), F.avg(y).alias("__my"))
    centred = long.join(F.broadcast(means), "column_name").select(
        "column_name", (F.col("value") - F.col("__mx")).alias("dx"),
        (y - F.col("__my")).alias("dy"))
    # A rounded mean leaves a residue, so constants are told by their range.
    s = centred.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), (F.min("dx") < F.max("dx")).alias("x_varies"),
        (F.min("dy") < F.max("dy")).alias("y_varies"), F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"))
    r = F.when(F.col("x_varies") & F.col("y_varies") & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                              F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    spark = df.sparkSession
    allf = spark.createDataFrame([(f,) for f in features], "column_name string")
    rs = allf.join(s.select("column_name", r.alias("r")), "column_name", "left")
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("column_name"))
    return rs.select("column_name", "r", F.row_number().over(w).cast("int").alias("rank"))


def extremes_by_rank(ranked: DataFrame, k: int = 15, rank: str = "rank") -> DataFrame:
    """The first and the last ``k`` rows of a ranked report; the ends may overlap."""
    n = ranked.agg(F.max(rank)).first()[0] or 0
    top = ranked.where(F.col(rank) <= k).select(F.lit("top").alias("end"), "*")
    bottom = ranked.where(F.col(rank) > n - k).select(F.lit("bottom").alias("end"), "*")
    return top.unionByName(bottom)


def preview(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, numbered from 1."""
    w = Window.orderBy(*order)
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def top_categories(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-NULL values, ties by value (code point order)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(col).cast("binary")]
    head = counts.orderBy(*order).limit(n)
    return head.select(col, "count", F.row_number().over(Window.orderBy(*order))
                       .cast("int").alias("rank"))


def quality_report(df: DataFrame, table_name: str) -> DataFrame:
    """Type, NULLs, distinct values and value range or text length per column.

    One long-form pass: every (column, value) pair is counted once after
    map-side combining, and the per-column figures come from those counts.
    """
    fields = df.schema.fields
    as_text = []
    for f in fields:
        x = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)
        as_text.append(x.cast("string").alias(f.name))
    names = [f.name for f in fields]
    long = df.select(*as_text).unpivot([], names, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    v = F.col("value")
    per_column = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(v).alias("distinct_non_null"),
        F.min(v.try_cast("double")).alias("__lo"), F.max(v.try_cast("double")).alias("__hi"),
        F.min(F.char_length(v)).alias("__llo"), F.max(F.char_length(v)).alias("__lhi"))
    kinds = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString(), isinstance(f.dataType, T.NumericType),
          isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "column_name string, __pos int, data_type string, __num boolean, __txt boolean")
    out = kinds.join(per_column, "column_name", "left")
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_non_null", F.lit(0)).cast("bigint").alias("distinct_non_null"),
        F.when(F.col("__num"), F.col("__lo")).alias("min_value"),
        F.when(F.col("__num"), F.col("__hi")).alias("max_value"),
        F.when(F.col("__txt"), F.col("__llo")).cast("int").alias("min_length"),
        F.when(F.col("__txt"), F.col("__lhi")).cast("int").alias("max_length"))


def approx_distinct(df: DataFrame, table_name: str, cols: Sequence[str],
                    rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``)."""
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"__d{i}")
                   for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("approx_distinct"))
        for i, c in enumerate(cols)])).alias("s")
    return agg.select(stack).select(F.lit(table_name).alias("table_name"), "s.column_name",
                                    "s.approx_distinct")


def compare_multisets(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whether two tables hold the same rows on ``cols``, as multisets.

    Both sides are tagged and aggregated together by their full row (NULL
    equals NULL), so one shuffle finds each distinct row's copies on either
    side; a row repeated on one side is matched copy by copy.
    """
    cols = list(cols)
    tagged = left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r")))
    per_row = tagged.groupBy(*cols).agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
    extra_l = F.greatest(F.col("l") - F.col("r"), F.lit(0))
    extra_r = F.greatest(F.col("r") - F.col("l"), F.lit(0))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("rows_left"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_right"),
        F.coalesce(F.sum(extra_l), F.lit(0)).cast("bigint").alias("unmatched_left"),
        F.coalesce(F.sum(extra_r), F.lit(0)).cast("bigint").alias("unmatched_right"),
    ).select("*", ((F.col("unmatched_left") == 0) & (F.col("unmatched_right") == 0)).alias("same"))


# Value ranges of a column at least. The more there are, the fewer values lie in one that must be sorted.
DRIFT_RANGES = 512


def distribution_distances(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Largest difference ``ks`` between both sides' shares of values up to any x, for every column.

    Each side is taken over its own non-NULL values, whose numbers are ``left_values`` and
    ``right_values``; without values on a side ``ks`` is NULL. The values are cut into ranges,
    and the shares at their ends are counted first. They bound the difference inside
    each range, so only ranges that may hold a larger one than seen at any end are sorted.
    """
    cols, by = list(cols), ["column_name", "__bucket"]
    values = long_values(left, cols).withColumn("__l", F.lit(1)).unionByName(
        long_values(right, cols).withColumn("__l", F.lit(0))).where("value IS NOT NULL")
    binned = assign_buckets(values, ["column_name"], "value", max(DRIFT_RANGES, buckets_for(values, ["column_name"])))
    sides = [F.sum("__l").alias("l"), F.sum(1 - F.col("__l")).alias("r")]
    whole = Window.partitionBy("column_name")
    upto = whole.orderBy("__bucket")
    ends = (binned.groupBy(*by).agg(*sides)
            .withColumns({"all_l": F.sum("l").over(whole), "all_r": F.sum("r").over(whole),
                          "to_l": F.sum("l").over(upto), "to_r": F.sum("r").over(upto)})
            .withColumns({"from_l": F.col("to_l") - F.col("l"), "from_r": F.col("to_r") - F.col("r")}))

    def apart(l: F.Column, r: F.Column) -> F.Column:
        return F.try_divide(l, F.col("all_l")) - F.try_divide(r, F.col("all_r"))

    # Both shares only rise, so inside a range they differ most if one side's values all come first.
    most = F.greatest(apart(F.col("to_l"), F.col("from_r")), -apart(F.col("from_l"), F.col("to_r")))
    ends = (ends.withColumn("ks", F.max(F.abs(apart(F.col("to_l"), F.col("to_r")))).over(whole))
            .withColumn("open", most > F.col("ks")).checkpoint())
    start = ["all_l", "all_r", "from_l", "from_r"]
    within = Window.partitionBy(*by).orderBy("value")
    inside = (binned.join(F.broadcast(ends.where("open").select(*by, *start)), by)
              .groupBy(*by, *start, "value").agg(*sides)
              .select("column_name", F.abs(apart(F.col("from_l") + F.sum("l").over(within),
                                                 F.col("from_r") + F.sum("r").over(within))).alias("ks")))
    found = ends.select("column_name", "ks", "all_l", "all_r").unionByName(inside, allowMissingColumns=True)
    found = found.groupBy("column_name").agg(F.max("all_l").alias("l"), F.max("all_r").alias("r"), F.max("ks").alias("ks"))
    names = left.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("l", F.lit(0)).alias("left_values"), F.coalesce("r", F.lit(0)).alias("right_values"), "ks")
