"""Reading the raw tables: schema check and missing-value normalization.

``read_table`` is the single entry point every job uses. It reads one table,
rejects it if its columns or types differ from the declared schema, and
applies the ingest rule: a string equal to one of the missing-value tokens and
a double NaN both become NULL. Nothing else changes, so the normalization is a
pure projection that stays inside whole-stage codegen and lets Catalyst push
column pruning and filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudframe.sources.tables import MISSING_TOKENS, RAW_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types all agree."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"table {name!r}: expected columns {want}, found {got}")


def missing_value_condition(field: T.StructField) -> Column | None:
    """Condition under which ingest turns this column's value into NULL."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c.isin(*MISSING_TOKENS)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.isnan(c)
    return None


def normalize(df: DataFrame) -> DataFrame:
    """Turn missing-value text and NaN into NULL; leave everything else as is."""
    cols = []
    for field in df.schema.fields:
        cond = missing_value_condition(field)
        if cond is None:
            cols.append(F.col(field.name))
        else:
            cols.append(F.when(cond, F.lit(None).cast(field.dataType))
                        .otherwise(F.col(field.name)).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as stored, after checking its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as ingested: schema checked, missing values normalized."""
    return normalize(read_raw(spark, tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several tables as ingested, keyed by name."""
    return {n: read_table(spark, tables_dir, n) for n in (names or RAW_TABLES)}


def nulled_value_count(df: DataFrame) -> Column:
    """Cells of a raw table that ``normalize`` turns into NULL, as one sum."""
    terms = [F.when(cond, 1).otherwise(0) for cond in
             (missing_value_condition(f) for f in df.schema.fields) if cond is not None]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return F.sum(total)


def ingest_raw_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                      names=None) -> DataFrame:
    """Check, normalize and write each raw table to ``out_dir/<name>.parquet``.

    Counting happens during the write through ``DataFrame.observe`` so each
    table is scanned exactly once. Returns one row per table with the rows read,
    the rows written (equal: ingest drops nothing) and the cells nulled.
    """
    from pyspark.sql.observation import Observation

    report = []
    for name in names or RAW_TABLES:
        raw = read_raw(spark, tables_dir, name)
        obs = Observation(f"ingest_{name}")
        observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"),
                               nulled_value_count(raw).alias("nulled"))
        normalize(observed).write.mode("overwrite").parquet(table_path(out_dir, name))
        metrics = obs.get
        written = spark.read.parquet(table_path(out_dir, name)).count()
        report.append((name, int(metrics["rows"]), int(written), int(metrics["nulled"] or 0)))
    schema = "table_name string, rows_read bigint, rows_written bigint, values_nulled bigint"
    return spark.createDataFrame(report, schema)


def whole_number(text: Column, kind: T.DataType) -> Column:
    """Text as an integer type, also where a gap in the column made it ``99180.0``."""
    number = text.try_cast("double")
    whole = F.when((number == F.floor(number)) & (F.abs(number) < 2**53), number).try_cast(kind)
    return F.coalesce(text.try_cast(kind), whole)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True,
             tokens=MISSING_TOKENS) -> DataFrame:
    """Read CSV text with a header, treating every missing-value token as NULL.

    All fields are read as text first, so leading zeros (zip codes) survive and a
    token such as ``NA`` never fails a numeric cast; typed columns are then
    converted with ``try_cast`` so malformed numbers become NULL. Quoted fields may hold
    line breaks. Without a schema every column stays text under its name in the header.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("multiLine", True)
    if schema is None:
        text = reader.csv(path)
        schema = text.schema
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = reader.schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.when(F.col(f.name).isin(*tokens), None).otherwise(F.col(f.name))
        if isinstance(f.dataType, T.IntegralType):
            c = whole_number(c, f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def _ingested_view_sql(name: str) -> str:
    cols = []
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    for f in SCHEMAS[name].fields:
        q = f'"{f.name}"'
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {q} IN ({tokens}) THEN NULL ELSE {q} END AS {q}")
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({q}) THEN NULL ELSE {q} END AS {q}")
        else:
            cols.append(q)
    return f"{name}_i AS (SELECT {', '.join(cols)} FROM {name})"


# SQL (DuckDB dialect) of the ingest rule: a WITH-clause defining ``<table>_i``
# for each raw table, read from views named after the tables. Reference SQL of
# the jobs starts from these views.
INGESTED_VIEWS_SQL = "WITH " + ",\n".join(_ingested_view_sql(n) for n in RAW_TABLES)
