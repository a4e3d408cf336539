"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as YYYY-MM-DD, nothing before or after.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(col: str | Column) -> Column:
    """The date of text written exactly ``YYYY-MM-DD``; anything else is NULL.

    Impossible dates (``2031-02-30``), day-first forms, times of day and
    surrounding spaces all give NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(col: str | Column, fmt: str) -> Column:
    """Text to timestamp with one format; text that does not fit becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start).cast("bigint")


def seeded_unit_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible number in [0, 1) from the given columns and a seed.

    Built from the 64-bit xxHash of the values, so it depends only on the row's
    content and the seed, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def seeded_hash64(seed: int, *cols: str | Column) -> Column:
    """A reproducible 64-bit integer from the given columns and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


# Digamma values psi(1)..psi(20): psi(n) = -gamma + sum_{k<n} 1/k.
_EULER_GAMMA = 0.57721566490153286061
DIGAMMA_TABLE = [-_EULER_GAMMA + sum(1.0 / k for k in range(1, n)) for n in range(1, 21)]


def digamma(col: str | Column) -> Column:
    """The digamma function for positive integer (count) arguments.

    Exact values up to 20 come from a lookup; above, the asymptotic series
    ``ln m - 1/(2m) - 1/(12m^2) + 1/(120m^4) - 1/(252m^6)`` is accurate far
    beyond double rounding of the estimates it feeds.
    """
    m = (F.col(col) if isinstance(col, str) else col).cast("double")
    table = F.array(*[F.lit(v) for v in DIGAMMA_TABLE])
    series = (F.log(m) - 1.0 / (2.0 * m) - 1.0 / (12.0 * m * m)
              + 1.0 / (120.0 * F.pow(m, 4)) - 1.0 / (252.0 * F.pow(m, 6)))
    return F.when(m <= 20, F.element_at(table, m.cast("int"))).otherwise(series)


def digamma_value(n: float) -> float:
    """Digamma of a positive integer, on the driver (for scalars)."""
    n = float(n)
    if n <= 20:
        return DIGAMMA_TABLE[int(n) - 1]
    return (math.log(n) - 1 / (2 * n) - 1 / (12 * n * n) + 1 / (120 * n ** 4)
            - 1 / (252 * n ** 6))
