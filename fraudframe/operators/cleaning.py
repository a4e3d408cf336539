"""Cleaning steps: exact de-duplication, pair exclusion, gap handling.

Every step is a lazy DataFrame transformation. De-duplication compares whole
rows (NULL equals NULL) and aggregates map-side first, so even a row repeated
millions of times collapses inside its input partitions before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudframe.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, may_match


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of every distinct row; rows differing anywhere all stay."""
    return df.dropDuplicates()


def exclude_key_pairs(df: DataFrame, denylist: DataFrame,
                      keys: Sequence[str] = ("transaction_id", "customer_id"),
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Remove rows whose key tuple is listed in ``denylist``.

    A row with a NULL key part is never removed (a NULL matches no listed
    pair). If ``df`` lacks a key column it is returned unchanged. A denylist too
    large to broadcast is first turned into a Bloom filter, so that only the rows
    which may be listed are shuffled to it; ``df`` is then read twice.
    """
    keys = list(keys)
    if not set(keys).issubset(df.columns):
        return df
    denied = denylist.select(*keys).dropDuplicates()
    if fits_broadcast(denied, max_rows):
        return df.join(F.broadcast(denied), keys, "left_anti").select(*df.columns)
    # Equal keys of different types have different hashes, and a stream can't be read twice.
    if df.isStreaming or any(df.schema[k].dataType != denied.schema[k].dataType for k in keys):
        return df.join(denied, keys, "left_anti").select(*df.columns)
    listed = may_match(denied, keys)
    return df.where(~listed).unionByName(df.where(listed).join(denied, keys, "left_anti").select(*df.columns))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the present ``subset`` columns."""
    present = [c for c in subset if c in df.columns]
    return df.na.drop(how="any", subset=present) if present else df


def fill_constant(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace NULLs of the present columns by a constant text.

    A non-string column is cast to text first, so the fill is never skipped.
    """
    present = {c: v for c, v in mapping.items() if c in df.columns}
    if not present:
        return df
    casts = {c: F.col(c).cast("string") for c in present
             if not isinstance(df.schema[c].dataType, T.StringType)}
    if casts:
        df = df.withColumns(casts)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the present columns; absent names are ignored."""
    present = {a: b for a, b in mapping.items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def as_categorical(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast the present columns to text (decimal text for integers)."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.col(c).cast("string") for c in present}) if present else df


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-NULL values of each column, in one aggregation."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_means(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Replace NULLs with given means; a column without a mean stays NULL."""
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) if m is not None
        else F.col(c).cast("double")
        for c, m in means.items()})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs of numeric columns with the column mean over all rows."""
    return fill_means(df, column_means(df, cols))


def project_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Keep the columns from ``first`` to ``last`` inclusive, in table order."""
    cols = df.columns
    return df.select(*cols[cols.index(first):cols.index(last) + 1])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the listed columns; names that are absent are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def feature_label_frame(df: DataFrame, key: str, label: str,
                        features: Sequence[str] | None = None) -> DataFrame:
    """Key, predictors and label in one frame (predictors default to all others)."""
    feats = list(features) if features is not None else [
        c for c in df.columns if c not in (key, label)]
    return df.select(key, *feats, label)
