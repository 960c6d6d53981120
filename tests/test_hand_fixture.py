"""The three reports on hand-made tables, against answers worked out by hand."""

import datetime as dt

import pytest

from complaintlens.operators import features, ingest, modes, stability
from tests import hand_tables as hand


def d(m, y=2013):
    return dt.date(y, m, 1)


@pytest.fixture(scope="module")
def typed(spark):
    return ingest.typed_complaints(hand.complaints(spark))


def test_stability_report(spark, typed):
    lookup = ingest.active_customers_lookup(hand.customers(spark))
    got = {(r.product, r.month): tuple(r)[2:] for r in stability.stability_report(typed, lookup, 10).collect()}
    assert got == {
        ("Brokerage", d(1)): (1, None, None, None, "no_baseline"),
        ("Mortgage", d(1)): (1, 0, None, None, "zero_expected"),
        ("Mortgage", d(2)): (1, 1, 0.0, "0", "ok"),
        ("Mortgage", d(10)): (0, 5, 1.0, "1", "ok"),
        ("Savings", d(1)): (5, 4, -0.25, "-0.25", "ok"),
        ("Savings", d(2)): (2, 8, 0.75, "0.75", "ok"),
        ("Savings", d(10)): (1, 40, 0.975, "0.97", "ok"),
        ("Travel", d(2)): (0, 0, None, None, "zero_expected"),
    }


def test_repeated_customer_rows_never_add_up(spark, typed):
    lookup = ingest.active_customers_lookup(hand.customers(spark, hand.CUSTOMERS + [("Savings", "60", "1/13")]))
    rows = stability.stability_report(typed, lookup, 10).where("product = 'Savings' AND month = DATE'2013-01-01'").collect()
    assert [(r.actual, r.expected) for r in rows] == [(5, 6)]


def test_matrix_and_trend(spark, typed):
    report = stability.stability_report(typed, ingest.active_customers_lookup(hand.customers(spark)), 10)
    matrix = stability.stability_matrix(report)
    assert matrix.columns == ["product", "1/13", "2/13", "10/13"]
    assert matrix.count() == 4
    trend = {(r.product, r.month): (r.delta, r.trend) for r in stability.complaint_trend(report).collect()}
    assert trend[("Savings", d(2))] == (-3, "decreasing")
    assert trend[("Mortgage", d(2))] == (0, "flat")
    assert trend[("Savings", d(10))] == (None, None)


def test_feature_report(spark, typed):
    costs = ingest.service_costs_lookup(hand.costs(spark))
    got = {
        (r.product_key, r.month, r.feature): (
            r.avg_rating,
            r.avg_cost,
            None if r.rating_per_cost is None else round(r.rating_per_cost, 4),
            None if r.rating_shortfall_pct is None else round(r.rating_shortfall_pct, 4),
            None if r.cost_excess_pct is None else round(r.cost_excess_pct, 4),
            r.is_best,
        )
        for r in features.feature_report(typed, costs).collect()
    }
    assert got == {
        ("savings", d(1), "Fees, other"): (2.0, 30.0, 0.0667, 33.3333, -25.0, False),
        ("savings", d(1), "Login"): (4.0, 15.0, 0.2667, -33.3333, -62.5, True),
        ("savings", d(1), "Transfer"): (3.0, 75.0, 0.04, 0.0, 87.5, False),
        ("savings", d(2), "Login"): (3.0, 15.0, 0.2, 0.0, 0.0, True),
        ("savings", d(2), "Transfer"): (3.0, 15.0, 0.2, 0.0, 0.0, False),
        ("savings", d(10), "Login"): (5.0, 0.0, None, 0.0, None, True),
        ("mortgage", d(1), "Transfer"): (1.0, 56.0, 0.0179, 0.0, 0.0, True),
        ("mortgage", d(2), "Escrow"): (0.0, 20.0, 0.0, None, 0.0, False),
        ("brokerage", d(1), "Login"): (4.0, 20.0, 0.2, 0.0, 0.0, True),
    }
    sliced = features.feature_report(typed, costs, product=" savings ", month="1/13")
    assert sliced.count() == 3
    findings = sorted(r.finding for r in features.hot_spot_findings(features.feature_report(typed, costs)).collect())
    assert findings == [
        "Fees, other is rated 33.33% less than average",
        "Transfer costs 87.5% more than average",
    ]


def test_mode_report(spark, typed):
    got = [(r.product, r.mode, r.avg_rating, r.priority) for r in modes.mode_report(typed, "SAVINGS").orderBy("priority").collect()]
    assert got == [
        ("Savings", "Branch", 4.0, 1),
        ("Savings", "Chat", 3.5, 2),
        ("Savings", "Phone", 3.5, 3),
        ("Savings", "Email", 2.5, 4),
    ]
    assert modes.mode_report(typed, "Unknown").count() == 0


# Made-up dirty rows; each is used or rejected per report as listed.
DIRTY = [
    (("12", "2013-01-05", "Phone", "Savings", "Login", "2", "5"), {"stability": "month_invalid", "feature": "month_invalid"}),
    (("13", "1/13", "Phone", "Savings", "Login", "2", "5"), {"stability": "month_invalid", "feature": "month_invalid"}),
    (("14", "1/5/13", "Phone", "Savings"), {"feature": "feature_missing", "mode": "rating_missing"}),
    (("15", "1/5/13", "Phone", "Savings", "Login", "2", "5"), {}),
    (("16", "1/5/13", "Phone", "Savings", "Login", "2", "4.5"), {"feature": "rating_invalid", "mode": "rating_invalid"}),
    (("17", "1/5/13", "Phone", "Savings", "Login", "n/a", "5"), {"feature": "response_time_invalid"}),
    (("18", "01/05/2013", "Phone", "Savings", "Login", "2", "5"), {}),
    (("19", "13/5/13", "Phone", "Savings", "Login", "2", "5"), {"stability": "month_invalid", "feature": "month_invalid"}),
    (("20", "1/5/13", "Phone", "Auto_Loan", "Login", "2", "5"), {}),
    (("21", "", " ", "Savings", "Login", " 7", "5"), {"stability": "month_missing", "feature": "month_missing", "mode": "mode_missing"}),
]


@pytest.mark.parametrize("row,expected", DIRTY, ids=[r[0][0] for r in DIRTY])
def test_dirty_row_rejected_only_where_needed(spark, row, expected):
    raw = hand.complaints(spark, [row])
    got = {r.report: r.reason for r in ingest.complaint_rejects(raw).collect()}
    assert got == expected
    typed = ingest.typed_complaints(raw).first()
    if "stability" not in expected:
        assert typed.month == dt.date(2013, 1, 1)


def test_month_rules(spark):
    from pyspark.sql import functions as F

    from complaintlens.functions import with_month

    cases = {
        "1/28/13": dt.date(2013, 1, 1),
        "12/1/69": dt.date(2069, 12, 1),
        "12/1/70": dt.date(1970, 12, 1),
        "3/1/2001": dt.date(2001, 3, 1),
        " 3 / x / 05 /extra": dt.date(2005, 3, 1),
        "+3/1/+5": dt.date(2005, 3, 1),
        "0/1/13": None,
        "3/1/123": None,
        "3/1/13\n": None,
        "3\t/1/13": None,
        "99999999999/1/13": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.month for r in with_month(df, "t", "month", 3, 0, 2).collect()}
    assert got == cases
    assert df.where(F.lit(True)).count() == len(cases)
