"""Loading CSV exports into typed tables.

A CSV file has no types, and a column's first rows do not tell them: a gap turns whole
numbers into ``30.0``, and codes with leading zeros look like numbers. So every value of a
column has a say, in one distributed pass over the text. No value is lost to a wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudframe.sources.ingest import SchemaMismatch, csv_scan, whole_number
from fraudframe.sources.tables import MISSING_TOKENS

# A leading zero makes a text a code, not a number.
WHOLE = r"^-?(0|[1-9][0-9]*)(\.0+)?$"
NUMBER = r"^-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def inferred_schema(text: DataFrame, expected: T.StructType | None = None) -> T.StructType:
    """The narrowest of bigint, double and string that holds every value of each text column.

    Columns without values are strings. An ``expected`` schema settles what the values leave
    open: whole numbers may be doubles, and anything may be text. Raises ``SchemaMismatch`` if
    its columns are others or values don't fit.
    """
    counts = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        counts += [F.count(c).alias(f"n{i}"),
                   F.count_if(c.rlike(WHOLE) & whole_number(c, T.LongType()).isNotNull()).alias(f"whole{i}"),
                   F.count_if(c.rlike(NUMBER)).alias(f"number{i}")]
    found, fields = text.agg(*counts).first(), []
    if expected is not None and expected.fieldNames() != text.columns:
        raise SchemaMismatch(f"expected columns {expected.fieldNames()}, found {text.columns}")
    for i, name in enumerate(text.columns):
        n = found[f"n{i}"]
        fits = [T.LongType()] * (found[f"whole{i}"] == n) + [T.DoubleType()] * (found[f"number{i}"] == n) + [T.StringType()]
        kind = fits[0] if n else T.StringType()
        if expected is not None:
            kind = expected[name].dataType
            if kind not in fits:
                raise SchemaMismatch(f"column {name!r} holds values that are not {kind.simpleString()}")
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)


def load_csv(spark: SparkSession, path: str, expected: T.StructType | None = None, tokens=MISSING_TOKENS) -> DataFrame:
    """All rows of CSV files with a header, typed by their values (see ``inferred_schema``).

    Missing-value text becomes NULL. Leading zeros, quotes, commas, outer spaces and line breaks
    inside quoted fields are kept. As such a line break can stand anywhere, a file is read by one
    task: export large tables as many files.
    """
    return csv_scan(spark, path, inferred_schema(csv_scan(spark, path, tokens=tokens), expected), tokens=tokens)
