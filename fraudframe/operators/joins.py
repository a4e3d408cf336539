"""Equi-joins between fact and dimension tables.

Large-to-large joins (transactions with locations, flags and times) are left to
a shuffle on ``transaction_id``; Spark keeps that hash partitioning across the
three joins, so each input is shuffled once. A side is broadcast only after its
rows and bytes have been measured and found small; beyond that the join
falls back to a shuffle join, where adaptive execution splits partitions of hot
keys (one customer can hold a tenth of all payments).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes of its values as text, that a join may broadcast after measuring it.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100_000_000

# A Bloom filter has about this many bits for each listed key, of which the key sets some. It never
# has more than 8 MB; beyond that more rows pass by chance, and the join that follows sorts them out.
FILTER_BITS = 12
SET_BITS = 6
MAX_FILTER_BITS = 1 << 26


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Measure ``df`` (one counting job) and report whether it may be broadcast."""
    if max_rows <= 0:
        return False
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    row = df.select(size.alias("size")).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).first()
    return row["rows"] <= max_rows and (row["bytes"] or 0) <= MAX_BROADCAST_BYTES


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when measured small.

    Columns keep ``big``'s order, followed by ``small``'s non-key columns.
    """
    keys = _keys(on)
    order = big.columns
    if how not in ("left_anti", "anti", "leftanti", "left_semi", "semi", "leftsemi"):
        order = order + [c for c in small.columns if c not in keys]
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, keys, how).select(*order)


def may_match(listed: DataFrame, keys: Sequence[str]) -> Column:
    """A Bloom filter as a condition: true for every row whose keys stand in ``listed``, and for few others.

    The filter is built by one aggregation over ``listed`` and reaches the tasks as one
    array, so the rows it is applied to need no shuffle.
    """
    words = -(-min(MAX_FILTER_BITS, max(1, listed.count()) * FILTER_BITS) // 64)
    bits = [F.pmod(F.xxhash64(*keys, F.lit(i)), F.lit(64 * words)) for i in range(SET_BITS)]
    masks = (listed.select(F.explode(F.array(*bits)).alias("bit"))
             .groupBy(F.expr("bit div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask")))
    every = listed.sparkSession.range(words).join(masks, "id", "left").select("id", F.coalesce("mask", F.lit(0)).alias("mask"))
    filled = every.agg(F.array_sort(F.collect_list(F.struct("id", "mask")))["mask"].alias("masks")).scalar()
    found = F.lit(True)
    for bit in bits:
        found &= F.getbit(F.get(filled, F.shiftright(bit, 6).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1
    return found


def join_with_suffixes(left: DataFrame, right: DataFrame, on, how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False,
                       max_rows: int | None = None) -> DataFrame:
    """Equi-join on key columns; other columns present on both sides get suffixes.

    Key columns appear once. With ``null_safe`` NULL keys match each other,
    otherwise SQL semantics apply and NULL keys match nothing. When ``max_rows``
    is given the right side is broadcast if it measures under that many rows.
    """
    keys = _keys(on)
    overlap = [c for c in left.columns if c in right.columns and c not in keys]
    lrename = {c: c + suffixes[0] for c in overlap}
    rrename = {c: c + suffixes[1] for c in overlap}
    left = left.withColumnsRenamed(lrename) if lrename else left
    right = right.withColumnsRenamed(rrename) if rrename else right
    if max_rows is not None and fits_broadcast(right, max_rows):
        right = F.broadcast(right)
    order = left.columns + [c for c in right.columns if c not in keys]
    if how in ("left_anti", "anti", "leftanti", "left_semi", "semi", "leftsemi"):
        order = left.columns
    if not null_safe:
        return left.join(right, keys, how).select(*order)
    rk = {k: f"__right_{k}" for k in keys}
    right = right.withColumnsRenamed(rk)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[rk[k]])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    for k in keys:
        if how in ("right", "right_outer"):
            joined = joined.withColumn(k, F.coalesce(joined[rk[k]], joined[k]))
    return joined.select(*order)


def join_detail(fact: DataFrame, detail: DataFrame, key: str = "transaction_id",
                how: str = "inner") -> DataFrame:
    """1:1 detail join on the transaction key (cardinality is not enforced)."""
    return join_with_suffixes(fact, detail, key, how)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """N:1 join to a dimension; broadcast when the dimension measures small."""
    return join_with_suffixes(fact, dim, key, how, max_rows=max_rows)


def join_optional(fact: DataFrame, dim: DataFrame, key: str,
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left N:1 join that keeps fact rows with no dimension row."""
    return join_dimension(fact, dim, key, "left", max_rows)
