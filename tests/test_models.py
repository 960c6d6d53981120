"""Graph components, rating model, clusters and forecast."""

import datetime as dt
import os

import pandas as pd
import pytest
from complaintlens.plans.inputs import typed_complaints


def test_groups_follow_chains(spark):
    # Made-up cost rows for the test: a chain a-b-c-d and a lone product e.
    rows = [("a", "f1", 5), ("b", "f1", 5), ("b", "f2", 5), ("c", "f2", 5), ("c", "f3", 5), ("d", "f3", 5), ("e", "f9", 5)]
    costs = spark.createDataFrame(rows, "product_key string, feature string, unit_cost int")
    from complaintlens.operators.graph import connected_product_groups

    got = {r[0]: (r[1], r[2]) for r in connected_product_groups(costs).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def _report(spark, series):
    rows = [(p, dt.date(2013 + i // 12, i % 12 + 1, 1), a) for p, values in series.items() for i, a in enumerate(values)]
    return spark.createDataFrame(rows, "product string, month date, actual bigint")
