"""Model jobs from raw tables to reports, with few trees."""

from __future__ import annotations

import os

import pytest
from fraudframe.operators.profiling import select_by_type

SIGNS_OF_FRAUD = {"risk_score", "V3", "V4", "V11", "V14", "V17"}


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def few_trees(presets):
    return [type(p)(**(vars(p) | {"trees": 30, "step": 0.1})) for p in presets]


def test_columns_are_chosen_by_type(spark):
    df = spark.createDataFrame([(1, 2.0, "a", True)], "n int, x double, s string, b boolean")
    assert select_by_type(df, "numeric", exclude=["n"]).columns == ["x"] and select_by_type(df, "text").columns == ["s"]
