"""Feature ranking: nearest-neighbour mutual information, mRMR, HSIC and PCA.

Mutual information (Ross 2014, k nearest neighbours in one dimension) is built
from value-range buckets. NumPy finds the k-th neighbour distance within each class and the
rows within that distance for all values whose neighbours surely lie in their bucket
(``bucket_neighbours``). The few others, near a bucket's ends, get neighbours from the buckets
beside it and range probes (``count_points_below``). No step holds a feature or class in one task.

HSIC with unit Gaussian kernels is evaluated exactly by a fast Gauss
transform: values fall into unit cells, each cell keeps a few hundred
moments, and only cells at most 8 apart are paired, so the cost is linear in
the rows instead of quadratic.

PCA fits MLlib's ``PCA`` on standardized features (the covariance is reduced
on the cluster; the d-by-d eigen-decomposition runs on the driver).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.functions.columns import DIGAMMA_TABLE, digamma, digamma_value, seeded_unit_hash
from fraudframe.operators import ordered
from fraudframe.operators.ordered import bucket_cuts, count_points_below, cut_at
from fraudframe.operators.profiling import long_values

# ----------------------------------------------------------------------------
# Mutual information

# Copies of one value regenerated per task when ties are broken.
COPY_CHUNK = 100_000


def _labelled_long(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    long = long_values(df, features, ids=[label])
    return long.where(F.col("value").isNotNull() & F.col(label).isNotNull()).select(
        "column_name", F.col(label).cast("bigint").alias("y"), F.col("value").alias("x"))


def tie_broken_values(long: DataFrame, seed: int = 123, scale: float = 1e-10) -> DataFrame:
    """Separate equal values by seeded noise far below the column's scale.

    Identical (feature, class, value) rows are collapsed, counted and expanded
    again with an index, so each copy gets its own reproducible offset that
    depends only on the data and the seed, not on partitioning.
    """
    mags = long.groupBy("column_name").agg(
        F.greatest(F.lit(1.0), F.avg(F.abs("x"))).alias("__mag"))
    copies = long.groupBy("column_name", "y", "x").agg(F.count(F.lit(1)).alias("__c"))
    # A value repeated very often is expanded in chunks spread over tasks, so
    # no single task regenerates all of its copies.
    chunk = COPY_CHUNK
    chunks = copies.select("column_name", "y", "x", "__c", F.explode(
        F.sequence(F.lit(0), ((F.col("__c") - 1) / chunk).cast("bigint"))).alias("__j"))
    chunks = chunks.repartition("column_name", "y", "x", "__j")
    first = F.col("__j") * chunk + 1
    last = F.least(F.col("__c"), (F.col("__j") + 1) * chunk)
    expanded = chunks.select("column_name", "y", "x",
                             F.explode(F.sequence(first, last)).alias("__i"))
    noise = seeded_unit_hash(seed, "column_name", "y", "x", "__i") - 0.5
    return (expanded.join(F.broadcast(mags), "column_name")
            .select("column_name", "y", (F.col("x") + noise * scale * F.col("__mag")).alias("x")))


NEIGHBOURS_SCHEMA = ("column_name string, __bucket int, kind string, y bigint, x double, before array<double>, "
                     "after array<double>, psi double")


def _digammas(counts: np.ndarray) -> np.ndarray:
    """``digamma_value`` of many positive integers."""
    m = counts.astype(float)
    series = np.log(m) - 1 / (2 * m) - 1 / (12 * m**2) + 1 / (120 * m**4) - 1 / (252 * m**6)
    return np.where(m <= 20, np.array(DIGAMMA_TABLE)[np.minimum(counts, 20) - 1], series)


def bucket_neighbours(k: int, last: int):
    """Function of one bucket's rows that counts the neighbours of every value it can.

    A value is settled if nothing outside of the bucket can be as near as its k-th nearest
    value of its class. Settled values only add to one sum per bucket (kind ``sum``). The few others are
    returned with the k values before and after them in their class (``open``), as are
    each class's last and first k values in the bucket, for the buckets beside it (``edge``).
    """
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        column, bucket = (part.as_py() for part in key)
        order = np.argsort(rows["x"].to_numpy())
        points, labels = rows["x"].to_numpy()[order], rows["y"].to_numpy()[order]
        lowest = -np.inf if bucket == 0 else points[0]
        highest = np.inf if bucket == last else points[-1]
        psi, found = 0.0, []
        by_label = np.argsort(labels, kind="stable")
        classes, starts = np.unique(labels[by_label], return_index=True)
        for y, at in zip(classes.tolist(), np.split(by_label, starts[1:])):
            v = points[at]
            padded = np.pad(v, k, constant_values=np.nan)
            before = np.stack([padded[k - i:k - i + len(v)] for i in range(1, k + 1)], 1)
            after = np.stack([padded[k + i:k + i + len(v)] for i in range(1, k + 1)], 1)
            r = np.sort(np.abs(np.hstack([before, after]) - v[:, None]), axis=1)[:, k - 1]
            settled = (v - r >= lowest) & (v + r <= highest)
            x, r = v[settled], r[settled]
            # Copies that noise could not separate have r = 0 and count each other.
            m = np.where(r > 0, np.searchsorted(points, x + r) - np.searchsorted(points, x - r, "right"),
                         np.searchsorted(points, x, "right") - np.searchsorted(points, x))
            psi += _digammas(np.maximum(m, 1)).sum()
            found.append(("edge", y, None, v[-k:].tolist(), v[:k].tolist(), None))
            for i in np.flatnonzero(~settled).tolist():
                found.append(("open", y, float(v[i]), before[i][~np.isnan(before[i])].tolist(),
                              after[i][~np.isnan(after[i])].tolist(), None))
        found.append(("sum", None, None, None, None, float(psi)))
        kinds = [pa.string(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
        return pa.Table.from_arrays(
            [pa.array([column] * len(found), pa.string()), pa.array([bucket] * len(found), pa.int32()),
             *[pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]],
            names=["column_name", "__bucket", "kind", "y", "x", "before", "after", "psi"])

    return run


def _open_radius(found: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """(column_name, y, x, r) of the open values, whose nearest values may lie in other buckets."""
    by = ["column_name", "y"]
    along = Window.partitionBy(*by).orderBy("__bucket")
    earlier = F.flatten(F.collect_list("before").over(along.rowsBetween(Window.unboundedPreceding, -1)))
    later = F.flatten(F.collect_list("after").over(along.rowsBetween(1, Window.unboundedFollowing)))
    beside = found.where("kind = 'edge'").select(
        *by, "__bucket", F.when(F.size(earlier) > k, F.slice(earlier, -k, k)).otherwise(earlier).alias("earlier"),
        F.slice(later, 1, k).alias("later"))
    near = F.transform(F.concat("before", "after", "earlier", "later"), lambda v: F.abs(v - F.col("x")))
    return (found.where("kind = 'open'").join(beside, [*by, "__bucket"]).join(F.broadcast(sizes), by)
            .select(*by, "x", F.element_at(F.array_sort(near), F.least(F.lit(k), F.col("n_c") - 1).cast("int")).alias("r")))


def mutual_information(df: DataFrame, features: Sequence[str], label: str = "Class",
                       k: int = 3, seed: int = 123) -> DataFrame:
    """Nearest-neighbour mutual information (nats) of each feature with the label.

    Per row: r is the distance to its k-th nearest other row of the same class
    (k capped at the class size - 1; classes of one row are dropped), and m the
    rows of any class strictly closer than r, itself included.
    ``mi = max(0, psi(N) + mean psi(k) - mean psi(N_class) - mean psi(m))``.
    Returns column_name, rows (rows with feature and label), mi and rank.
    """
    spark = df.sparkSession
    base = _labelled_long(df, features, label)
    rows = base.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"))
    long = tie_broken_values(base, seed).persist()
    sizes = long.groupBy("column_name", "y").agg(F.count(F.lit(1)).alias("n_c")).where("n_c > 1").persist()
    long = long.join(F.broadcast(sizes.select("column_name", "y")), ["column_name", "y"])
    buckets = max(1, -(-(sizes.groupBy("column_name").agg(F.sum("n_c").alias("n")).agg(F.max("n")).first()[0] or 0)
                       // ordered.BUCKET_ROWS))
    cuts = bucket_cuts(long, ["column_name"], "x", buckets).persist() if buckets > 1 else None
    found = (cut_at(long, cuts, ["column_name"], "x", buckets).groupBy("column_name", "__bucket")
             .applyInArrow(bucket_neighbours(k, buckets - 1), NEIGHBOURS_SCHEMA).persist())
    # Several stages read this at once: without a job of its own they wait for each other or search again.
    found.count()
    radius = _open_radius(found, sizes, k).persist()

    # m = #(x_j < x + r) - #(x_j <= x - r), over every kept row of any class.
    # A value repeated millions of times exhausts the noise: copies that stay equal
    # have r = 0 and count each other, m = #(x_j <= x) - #(x_j < x). Equal values of
    # a class share r and m, so (feature, class, value) identifies a probe.
    points = long.select("column_name", F.col("x").alias("v"))
    apart = F.col("r") > 0
    probes = radius.select("column_name", "y", "x", (F.col("x") + F.col("r")).alias("v"),
                           F.lit(True).alias("upper"), apart.alias("strict")).unionByName(
        radius.select("column_name", "y", "x", (F.col("x") - F.col("r")).alias("v"),
                      F.lit(False).alias("upper"), (~apart).alias("strict")))
    counted = count_points_below(points, probes, ["column_name"], "v", "strict",
                                 ["y", "x", "upper"], "below", buckets, cuts)
    within = (F.max(F.when(F.col("upper"), F.col("below")))
              - F.max(F.when(~F.col("upper"), F.col("below"))))
    probe_counts = counted.groupBy("column_name", "y", "x").agg(
        F.greatest(within, F.lit(1)).alias("m"))
    opened = radius.join(probe_counts, ["column_name", "y", "x"]).select("column_name", digamma("m").alias("psi"))
    n = F.col("n_c")
    totals = (found.where("kind = 'sum'").select("column_name", "psi").unionByName(opened)
              .groupBy("column_name").agg(F.sum("psi").alias("pm"))
              .join(sizes.groupBy("column_name").agg(
                  F.sum(n).alias("n"), F.sum(n * digamma(F.least(F.lit(k), n - 1))).alias("pk"),
                  F.sum(n * digamma(n)).alias("pc")), "column_name"))
    mi = F.greatest(F.lit(0.0), digamma("n") + (F.col("pk") - F.col("pc") - F.col("pm")) / F.col("n"))
    allf = spark.createDataFrame([(f,) for f in features], "column_name string")
    out = (allf.join(rows, "column_name", "left").join(totals.select("column_name", mi.alias("mi")),
                                                        "column_name", "left")
           .select("column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                   F.coalesce("mi", F.lit(0.0)).alias("mi")))
    w = Window.orderBy(F.col("mi").desc(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def mrmr_order(relevance: dict[str, float], abs_corr: dict[tuple[str, str], float],
               features: Sequence[str]) -> list[tuple[int, str, float, float, float]]:
    """Greedy minimum-redundancy maximum-relevance order of all features.

    Works on the d-by-d summaries only. Each step picks the unchosen feature
    maximizing relevance minus mean |r| with the chosen ones; ties go to the
    feature listed first; negative scores do not stop the ranking.
    """
    chosen: list[str] = []
    out = []
    remaining = list(features)
    while remaining:
        best = None
        for f in remaining:
            red = (sum(abs_corr.get((f, c), 0.0) for c in chosen) / len(chosen)) if chosen else 0.0
            score = relevance[f] - red
            if best is None or score > best[3] + 1e-15:
                best = (f, relevance[f], red, score)
        f, rel, red, score = best
        chosen.append(f)
        remaining.remove(f)
        out.append((len(chosen), f, rel, red, score))
    return out


# ----------------------------------------------------------------------------
# HSIC

# Cells paired up to this distance; beyond it the kernel is below e^-64.
HSIC_CELL_REACH = 8
# Terms of the exp(2uv) series; |2uv| <= 1/2 bounds the remainder near 2e-14.
HSIC_TERMS = 13


HSIC_MOMENTS_SCHEMA = "column_name string, cell bigint, moments array<double>"


def _hsic_moments(cells: DataFrame) -> DataFrame:
    """Per (column, cell, j): the cell's moment ``j = (D + reach) * terms + k``,
    the sum of w * exp(-u^2 - 2 D u) * u^k.

    Each task turns its Arrow batches into the moment matrix with NumPy, adds
    it up per cell over all batches and emits one row per cell; Spark then adds
    the per-task partials. Rows never leave their task, only per-cell sums do.
    """
    import numpy as np
    import pandas as pd

    ds = np.arange(-HSIC_CELL_REACH, HSIC_CELL_REACH + 1, dtype="float64")
    ks = np.arange(HSIC_TERMS, dtype="float64")
    width = len(ds) * HSIC_TERMS

    def partial(batches):
        sums = {}
        for pdf in batches:
            u = pdf["u"].to_numpy("float64")
            w = pdf["w"].to_numpy("float64")
            e = w[:, None] * np.exp(-(u * u)[:, None] - 2.0 * u[:, None] * ds[None, :])
            powers = u[:, None] ** ks[None, :]
            m = (e[:, :, None] * powers[:, None, :]).reshape(len(u), width)
            for cell, rows in pdf.groupby(["column_name", "cell"], sort=False).indices.items():
                sums[cell] = sums.get(cell, 0.0) + m[rows].sum(axis=0)
        if sums:
            names, numbers = zip(*sums)
            yield pd.DataFrame({"column_name": names, "cell": numbers, "moments": list(sums.values())})

    parts = cells.select("column_name", "cell", "u", "w").mapInPandas(
        partial, HSIC_MOMENTS_SCHEMA)
    return (parts.select("column_name", "cell", F.posexplode("moments").alias("j", "v"))
            .groupBy("column_name", "cell", "j").agg(F.sum("v").alias("v")))


def hsic_sums(weighted: DataFrame) -> DataFrame:
    """``sum_ij w_i w_j exp(-(x_i - x_j)^2)`` per column from (column, x, w) rows.

    Exact to about 1e-13 relative: each unit cell's moments are paired with
    those of the cells up to ``HSIC_CELL_REACH`` away. Rows only feed the
    per-cell moments; the pairing works on cells, whose number is bounded by
    the value range.
    """
    cells = weighted.select(
        "column_name", F.floor("x").cast("bigint").alias("cell"),
        (F.col("x") - F.floor("x") - 0.5).alias("u"), "w")
    mom = _hsic_moments(cells)
    packed = (mom.groupBy("column_name", "cell")
              .agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("__jv"))
              .select("column_name", "cell", F.col("__jv.v").alias("m")).persist())
    reach = HSIC_CELL_REACH
    left = packed.select("column_name", "cell", "m",
                         F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("D"))
    left = left.withColumn("__b", F.col("cell") - F.col("D"))
    right = packed.select("column_name", F.col("cell").alias("__b"), F.col("m").alias("__rm"))
    joined = left.join(right, ["column_name", "__b"])
    la = F.slice("m", (F.col("D") + reach) * HSIC_TERMS + 1, F.lit(HSIC_TERMS))
    rb = F.slice("__rm", (reach - F.col("D")) * HSIC_TERMS + 1, F.lit(HSIC_TERMS))
    coef = F.array(*[F.lit((2.0 ** k) / math.factorial(k)) for k in range(HSIC_TERMS)])
    terms = F.zip_with(F.zip_with(la, rb, lambda a, b: a * b), coef, lambda a, c: a * c)
    inner = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    contrib = F.exp(-(F.col("D") * F.col("D")).cast("double")) * inner
    return joined.groupBy("column_name").agg(F.sum(contrib).alias("s"))


def hsic(df: DataFrame, features: Sequence[str], label: str = "Class",
         grid: float | None = None) -> DataFrame:
    """Biased HSIC of each unscaled feature with the 0/1 label, ranked.

    ``hsic = 2 (1 - 1/e) / n^2 * sum_ij w_i w_j exp(-(x_i - x_j)^2)`` with
    ``w = y - mean(y)`` over the rows where feature and label are present.
    With ``grid``, values are first rounded to multiples of it and rows with
    the same rounded value are collapsed (their weights summed), bounding the
    work by the value range instead of the row count.
    """
    spark = df.sparkSession
    long = _labelled_long(df, features, label)
    stats = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("y").alias("ybar"))
    weighted = long.join(F.broadcast(stats), "column_name").select(
        "column_name", "x", (F.col("y") - F.col("ybar")).alias("w"))
    if grid:
        weighted = weighted.withColumn("x", F.round(F.col("x") / grid) * grid).groupBy(
            "column_name", "x").agg(F.sum("w").alias("w"))
    sums = hsic_sums(weighted)
    const = 2.0 * (1.0 - math.exp(-1.0))
    allf = spark.createDataFrame([(f,) for f in features], "column_name string")
    out = (allf.join(stats, "column_name", "left").join(sums, "column_name", "left")
           .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
                   F.coalesce(F.lit(const) * F.col("s") / (F.col("n") * F.col("n")),
                              F.lit(0.0)).alias("hsic")))
    w = Window.orderBy(F.col("hsic").desc(), F.col("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


# ----------------------------------------------------------------------------
# PCA


def pca_input(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, dict]:
    """Mean-fill NULLs, then centre and scale by population std (1 if 0)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    means = {c: row[f"m{i}"] for i, c in enumerate(features)}
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"),
                                           F.lit(means[c] if means[c] is not None else 0.0))
                             for c in features})
    row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    params = {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(features)}
    scaled = filled.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s if s else 1.0)
                                 for c, (m, s) in params.items()})
    return scaled, params


def fit_pca(scaled: DataFrame, features: Sequence[str], k: int = 10):
    """Fit MLlib PCA; return (eigenvalues of all k, loadings d x k, total variance).

    Each component is signed so that its largest-magnitude loading is positive.
    """
    import numpy as np
    from pyspark.ml.feature import PCA, VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(scaled)
    model = PCA(k=k, inputCol="__features", outputCol="__pcs").fit(vec.select("__features"))
    ratios = np.array(model.explainedVariance.toArray())
    pc = np.array(model.pc.toArray())
    var_row = scaled.agg(*[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(features)]).first()
    total = float(sum((var_row[f"v{i}"] or 0.0) for i in range(len(features))))
    for j in range(pc.shape[1]):
        idx = int(np.argmax(np.abs(pc[:, j])))
        if pc[idx, j] < 0:
            pc[:, j] = -pc[:, j]
    return ratios * total, pc, total


def pca_scores(scaled: DataFrame, features: Sequence[str], pc, keep: Sequence[str] = ()) -> DataFrame:
    """Row scores on each component as plain column expressions."""
    exprs = []
    for j in range(pc.shape[1]):
        s = F.lit(0.0)
        for i, c in enumerate(features):
            s = s + F.col(c) * F.lit(float(pc[i, j]))
        exprs.append(s.alias(f"pc{j + 1}"))
    return scaled.select(*keep, *exprs)


__all__ = [
    "mutual_information", "mrmr_order", "hsic", "hsic_sums", "pca_input", "fit_pca",
    "pca_scores", "tie_broken_values", "digamma_value",
]
