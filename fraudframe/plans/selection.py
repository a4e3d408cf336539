"""Feature-ranking and dimension-reduction jobs on transaction features.

Relevance (mutual information, HSIC) and redundancy (correlation) are
computed on the cluster; only their feature-by-feature summaries reach the
driver, where the greedy mRMR ordering and the PCA eigen-decomposition run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudframe.operators import selection as sel
from fraudframe.operators.profiling import correlation_matrix
from fraudframe.sources.ingest import read_table
from fraudframe.sources.tables import NUMERIC_FEATURES

# Components kept by the PCA jobs.
PCA_COMPONENTS = 10
# Grid step of the approximate HSIC ranking. Rounding to 0.05 moved weakly
# dependent features by up to 13% on test data; a 1e-4 grid keeps every value
# within a fraction of a percent while still collapsing near-equal values.
HSIC_GRID = 1e-4


def mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information of each feature with the fraud label."""
    tx = read_table(spark, tables_dir, "transactions")
    return sel.mutual_information(tx, NUMERIC_FEATURES, "Class", k=3, seed=123)


def mrmr_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy minimum-redundancy maximum-relevance order of all features."""
    tx = read_table(spark, tables_dir, "transactions")
    mi = sel.mutual_information(tx, NUMERIC_FEATURES, "Class", k=3, seed=123)
    relevance = {r["column_name"]: r["mi"] for r in mi.collect()}
    corr = correlation_matrix(tx, NUMERIC_FEATURES)
    abs_corr = {(r["col_a"], r["col_b"]): abs(r["r"]) if r["r"] is not None else 0.0
                for r in corr.collect()}
    order = sel.mrmr_order(relevance, abs_corr, NUMERIC_FEATURES)
    return spark.createDataFrame(
        order, "position int, column_name string, relevance double, redundancy double, "
               "score double")


def hsic_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact biased HSIC of each unscaled feature with the fraud label, ranked."""
    return sel.hsic(read_table(spark, tables_dir, "transactions"), NUMERIC_FEATURES, "Class")


def hsic_rank_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HSIC ranking with values first rounded to a 0.05 grid and collapsed."""
    return sel.hsic(read_table(spark, tables_dir, "transactions"), NUMERIC_FEATURES, "Class",
                    grid=HSIC_GRID)


def _pca(spark: SparkSession, tables_dir: str):
    tx = read_table(spark, tables_dir, "transactions")
    scaled, _ = sel.pca_input(tx, NUMERIC_FEATURES)
    eig, pc, total = sel.fit_pca(scaled, NUMERIC_FEATURES, PCA_COMPONENTS)
    return scaled, eig, pc, total


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalue, share and cumulative share of the first ten components."""
    _, eig, _, total = _pca(spark, tables_dir)
    rows, cum = [], 0.0
    for j, v in enumerate(eig):
        ratio = float(v) / total if total else 0.0
        cum += ratio
        rows.append((j + 1, float(v), ratio, cum))
    return spark.createDataFrame(rows, "component int, explained_variance double, "
                                       "variance_ratio double, cumulative_ratio double")


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each standardized feature in each of the first ten components."""
    _, _, pc, _ = _pca(spark, tables_dir)
    rows = [(j + 1, c, float(pc[i, j])) for j in range(pc.shape[1])
            for i, c in enumerate(NUMERIC_FEATURES)]
    return spark.createDataFrame(rows, "component int, column_name string, loading double")


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row's scores on the first ten components."""
    scaled, _, pc, _ = _pca(spark, tables_dir)
    return sel.pca_scores(scaled, NUMERIC_FEATURES, pc, keep=["transaction_id"])


__all__ = ["mutual_information", "mrmr_rank", "hsic_rank", "hsic_rank_grid", "pca_variance",
           "pca_loadings", "pca_project"]
