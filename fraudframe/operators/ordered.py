"""Ordered statistics without funnelling a group through one task.

A window partitioned only by a column name or a class label would put nearly
all rows of a feature into a single task. ``running_totals`` instead splits each
group into value-range buckets (cut points from ``percentile_approx``), takes the
running sum inside each bucket with a window, and adds the total of all earlier
buckets, computed on the tiny per-bucket table. Every bucket is an independent
task, so the work spreads over the cluster however large a group grows.

``exact_quantiles`` sorts hardly anything. Approximate percentiles give every wanted
rank a narrow range of values that surely holds it. Ranges that still hold many values
are narrowed again the same way. Only the values inside the last range are ordered, and
the rows below it are counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a bucket on average. Each bucket is one window task, so groups of any size are
# cut into independent sorts of about this size.
BUCKET_ROWS = 250_000

# Steps of the percentiles that narrow a wanted rank, and the most values sorted for one.
GRID = 500
SORTED_VALUES = 200_000


def buckets_for(df: DataFrame, by: Sequence[str]) -> int:
    """Buckets that leave about ``BUCKET_ROWS`` rows in each one of the largest group."""
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")) if by else df.agg(F.count(F.lit(1)).alias("n"))
    return max(1, -(-(sizes.agg(F.max("n")).first()[0] or 0) // BUCKET_ROWS))


def bucket_cuts(points: DataFrame, by: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Per group the percentiles of ``points`` that part its buckets; only their balance is approximate."""
    return points.groupBy(*by).agg(F.percentile_approx(
        F.col(value), [i / buckets for i in range(1, buckets)], 10 * buckets).alias("__cuts"))


def cut_at(df: DataFrame, cuts: DataFrame, by: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Add ``__bucket``, by the ``bucket_cuts`` of each group: the number of cuts below the value.

    A binary search with one short column for each of its steps. One expression with a
    comparison for every cut would outgrow what the JVM compiles.
    """
    found = df.withColumn("__bucket", F.lit(0))
    if buckets == 1:
        return found
    found, at = found.join(F.broadcast(cuts), list(by), "left"), F.col("__bucket")
    for k in range((buckets - 1).bit_length() - 1, -1, -1):
        below = F.get("__cuts", at + ((1 << k) - 1)) < F.col(value)
        found = found.withColumn("__bucket", F.when(below, at + (1 << k)).otherwise(at))
    return found.drop("__cuts")


def assign_buckets(df: DataFrame, by: Sequence[str], value: str, buckets: int | None = None) -> DataFrame:
    """Add ``__bucket``: the value-range bucket of each row within its group.

    Equal values always share a bucket, so ties never straddle a boundary.
    The cut table holds ``groups * buckets`` numbers and is broadcast.
    """
    buckets = buckets or buckets_for(df, by)
    return cut_at(df, bucket_cuts(df, by, value, buckets) if buckets > 1 else df, by, value, buckets)


def running_totals(df: DataFrame, by: Sequence[str], value: str, order: Sequence[str],
                   weight: str | None = None, out: str = "cum_before",
                   buckets: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows strictly earlier in the group.

    Rows are ordered by ``order`` (whose first column must be the numeric
    ``value``); give a total order, or equal rows get an arbitrary sequence.
    Without ``weight`` every row counts 1, which yields a 0-based rank.
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    b = assign_buckets(df.withColumn("__w", w.cast("bigint")), by, value, buckets).persist()
    local = Window.partitionBy(*by, "__bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("__local", F.sum("__w").over(local) - F.col("__w"))
    totals = b.groupBy(*by, "__bucket").agg(F.sum("__w").alias("__bw"))
    prior = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bw").over(prior), F.lit(0)))
    return (b.join(F.broadcast(offsets.drop("__bw")), [*by, "__bucket"], "left")
            .withColumn(out, F.col("__offset") + F.col("__local"))
            .drop("__w", "__local", "__offset", "__bucket"))


def rank_ranges(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> list[dict]:
    """For each group and probability: the ranks at ``p * (n - 1)`` and values that enclose them.

    At most about ``SORTED_VALUES`` different values lie between ``low`` and ``high``. Groups
    must be few, such as columns and classes, as this list is held by the driver.
    """
    v, found = F.col(value), []
    for row in df.groupBy(*by).agg(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).where("n > 0").collect():
        for number, p in enumerate(probs):
            at = (row["n"] - 1) * float(p)
            found.append({**{c: row[c] for c in by}, "q": number, "part": at - math.floor(at), "first": math.floor(at),
                          "second": math.ceil(at), "low": row["low"], "high": row["high"], "between": row["n"]})
    inside = F.when((v >= F.col("low")) & (v <= F.col("high")), v)
    while wide := [r for r in found if r["between"] > SORTED_VALUES and r["low"] < r["high"]]:
        rows = _with_ranges(df, by, wide).groupBy(*[f"__{c}" for c in by], "q").agg(
            F.count_if(v < F.col("low")).alias("below"), F.count(inside).alias("n"),
            F.percentile_approx(inside, [i / GRID for i in range(1, GRID)], 10 * GRID).alias("cuts")).collect()
        steps = {(*[row[f"__{c}"] for c in by], row["q"]): row for row in rows}
        for r in wide:
            row = steps[(*[r[c] for c in by], r["q"])]
            # Percentiles are off by a tenth of a step at most, so one step more on each side is enough.
            cuts, n = [r["low"], *row["cuts"], r["high"]], row["n"]
            first = max(0, (r["first"] - row["below"]) * GRID // n - 1)
            last = min(GRID, -(-(r["second"] - row["below"] + 1) * GRID // n) + 1)
            r["low"], r["high"], r["between"] = cuts[first], cuts[last], (last - first) * n / GRID
    return found


def _with_ranges(df: DataFrame, by: Sequence[str], ranges: list[dict]) -> DataFrame:
    """Each row with every range of its group, whose name columns begin with two underscores."""
    kinds = ", ".join([f"`__{c}` {df.schema[c].dataType.simpleString()}" for c in by]
                      + ["q int, part double, first long, second long, low double, high double"])
    rows = [(*[r[c] for c in by], *[r[c] for c in ("q", "part", "first", "second", "low", "high")]) for r in ranges]
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by))
    return df.join(F.broadcast(df.sparkSession.createDataFrame(rows, kinds)), same)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Linear-interpolation quantiles of the non-NULL ``value`` per group.

    The quantile for ``p`` sits at position ``p * (n - 1)`` of the sorted values,
    interpolated between its two neighbouring order statistics (1, 2, 4, 10 give
    1.75, 3 and 5.5 for the quartiles). Groups with no values are absent.
    """
    by = list(by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    values = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    ranges = rank_ranges(values, by, "__v", probs)
    keys = [F.col(f"__{c}").alias(c) for c in by]
    # Rows below a range are one value, NULL, which comes first.
    near = (_with_ranges(values, by, ranges).where(F.col("__v") <= F.col("high"))
            .groupBy(*keys, "q", "part", "first", "second", F.when(F.col("__v") >= F.col("low"), F.col("__v")).alias("v"))
            .agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*by, "q").orderBy("v"))
    near = near.withColumn("upto", upto)

    def at(rank: str) -> F.Column:
        return F.max(F.when((F.col("upto") > F.col(rank)) & (F.col("upto") - F.col("n") <= F.col(rank)), F.col("v")))

    found = near.groupBy(*by, "q", "part").agg(at("first").alias("a"), at("second").alias("b"))
    exact = F.col("a") + F.col("part") * (F.col("b") - F.col("a"))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("q") == i, exact)).alias(n) for i, n in enumerate(names)])


def count_points_below(points: DataFrame, probes: DataFrame, by: Sequence[str], value: str,
                       strict: str, keys: Sequence[str], out: str = "below",
                       buckets: int | None = None, cuts: DataFrame | None = None) -> DataFrame:
    """For each probe, the points of its group below its value.

    ``points`` and ``probes`` share the ``by`` columns and ``value``; a probe
    with ``strict`` true counts points ``< value``, otherwise ``<= value``.
    ``keys`` (with ``by``) identify each probe and are returned with ``out``.
    Points and probes are cut into the same value-range buckets; inside a
    bucket NumPy's ``searchsorted`` counts the points below each probe, and the
    point totals of all earlier buckets are added from a small per-bucket
    table. Each bucket is one independent task. ``cuts`` are the points' ``bucket_cuts``,
    if they are known.
    """
    import numpy as np
    import pandas as pd

    by = list(by)
    buckets = buckets or buckets_for(points, by)
    if cuts is None and buckets > 1:
        cuts = bucket_cuts(points, by, value, buckets)

    def bucketed(df):
        return cut_at(df, cuts, by, value, buckets)

    keys = list(keys)
    key_fields = probes.select(*keys).schema.fields
    pts = bucketed(points.select(*by, value)).withColumn("__probe", F.lit(False)) \
        .withColumn("__strict", F.lit(False))
    for f in key_fields:
        pts = pts.withColumn(f"__k_{f.name}", F.lit(None).cast(f.dataType))
    prb = bucketed(probes.select(*by, value, F.col(strict).alias("__strict"),
                                 *[F.col(c).alias(f"__k_{c}") for c in keys])).withColumn(
        "__probe", F.lit(True))
    both = pts.unionByName(prb)
    key_cols = [f"__k_{c}" for c in keys]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in
                        probes.select(*by).schema.fields] + ["__bucket int"]
                       + [f"__k_{f.name} {f.dataType.simpleString()}" for f in key_fields]
                       + ["__local bigint"])

    def local_counts(pdf: pd.DataFrame) -> pd.DataFrame:
        is_probe = pdf["__probe"].to_numpy(bool)
        vals = np.sort(pdf.loc[~is_probe, value].to_numpy("float64"))
        pr = pdf.loc[is_probe]
        v = pr[value].to_numpy("float64")
        strict_mask = pr["__strict"].to_numpy(bool)
        left = np.searchsorted(vals, v, side="left")
        right = np.searchsorted(vals, v, side="right")
        res = pr[by + ["__bucket"] + key_cols].copy()
        res["__local"] = np.where(strict_mask, left, right).astype("int64")
        return res

    local = both.groupBy(*by, "__bucket").applyInPandas(local_counts, schema)
    totals = pts.groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__bw"))
    prior = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bw").over(prior), F.lit(0)))
    return local.join(F.broadcast(offsets.drop("__bw")), [*by, "__bucket"], "left").select(
        *by, *[F.col(f"__k_{c}").alias(c) for c in keys],
        (F.coalesce("__offset", F.lit(0)) + F.col("__local")).alias(out))
