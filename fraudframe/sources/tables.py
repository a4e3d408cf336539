"""Declared schemas of the raw fraud tables and the missing-value vocabulary.

The eight tables arrive as exported by the source systems. Every reader checks
the file against these schemas and rejects a table whose columns or types
differ, so a changed export fails loudly instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# Numeric transaction features in table order (the label is kept apart).
NUMERIC_FEATURES = V_COLUMNS + ["Amount"]

# Text values that mean "missing" in the exports. These are the missing-value
# markers of the common CSV readers; matching is exact and case-sensitive.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()

TRANSACTIONS = _schema(
    ("transaction_id", _S), *[(c, _D) for c in V_COLUMNS], ("Amount", _D),
    ("Class", _L), ("customer_id", _L), ("device_id", _S),
)
LOCATIONS = _schema(
    ("transaction_id", _S), ("ip_address", _S), ("country", _S), ("city", _S),
    ("zip_code", _S), ("merchant", _S),
)
CUSTOMERS = _schema(
    ("customer_id", _L), ("name", _S), ("age", _L), ("email", _S), ("phone", _S),
    ("country", _S), ("credit_score", _L), ("join_date", _S),
)
DEVICES = _schema(
    ("device_id", _S), ("browser", _S), ("os", _S), ("device_type", _S),
    ("user_agent", _S), ("first_seen", _TS),
)
FLAGS = _schema(
    ("transaction_id", _S), ("is_flagged", _L), ("rule_code", _S), ("risk_score", _D),
)
TIME_TABLE = _schema(
    ("transaction_id", _S), ("tx_time", _TS), ("received_at", _TS), ("channel", _S),
)
CREDITCARD = _schema(
    ("Time", _L), *[(c, _D) for c in V_COLUMNS], ("Amount", _D), ("Class", _L),
)
DENIED_PAIRS = _schema(
    ("transaction_id", _S), ("customer_id", _L), ("listed_on", _S), ("note", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "locations": LOCATIONS,
    "customers": CUSTOMERS,
    "devices": DEVICES,
    "flags": FLAGS,
    "time_table": TIME_TABLE,
    "creditcard": CREDITCARD,
    "denied_pairs": DENIED_PAIRS,
}

# The eight raw tables in the order reports list them.
RAW_TABLES = [
    "transactions", "locations", "customers", "devices", "flags", "time_table",
    "creditcard", "denied_pairs",
]

# The six tables merged into the prepared transaction table.
SOURCE_TABLES = ["transactions", "locations", "flags", "time_table", "devices", "customers"]

# Natural key of each table, used by duplicate-key checks.
TABLE_KEYS = {
    "transactions": "transaction_id",
    "locations": "transaction_id",
    "flags": "transaction_id",
    "time_table": "transaction_id",
    "denied_pairs": "transaction_id",
    "devices": "device_id",
    "customers": "customer_id",
}
