"""Approximate and sampled jobs: checked against exact answers within their bounds."""

import collections
import math

import pandas as pd
import pytest

from complaintlens.plans import reports
from complaintlens.plans.result_sql import with_common
from tests.compare import duckdb_result


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_ids_within_five_percent(spark, folder):
    exact = {
        (r["product"], r["month"].date() if hasattr(r["month"], "date") else r["month"]): (r["n"], r["d"])
        for r in duckdb_result(
            folder,
            with_common(
                "SELECT product, month, count(*) AS n, count(DISTINCT complaint_id) AS d FROM typed "
                "WHERE product IS NOT NULL AND month IS NOT NULL GROUP BY ALL"
            ),
        )
    }
    got = reports.approx_distinct_complaint_ids(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.product, r.month)]
        assert r.row_count == n
        assert r.distinct_ids <= n
        assert abs(r.distinct_ids - d) <= max(1, 0.05 * d)


def test_quantiles_within_rank_bound(spark, folder):
    rows = pd.DataFrame(
        duckdb_result(folder, with_common("SELECT lower(product) AS k, response_time AS t FROM typed WHERE product IS NOT NULL AND response_time IS NOT NULL"))
    )
    groups = {k: sorted(g.t.tolist()) for k, g in rows.groupby("k")}
    got = reports.response_time_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r.product_key]
        n = len(values)
        assert r.complaints == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (r.product_key, q, v)


def test_frequent_features_bounds(spark, folder):
    rows = duckdb_result(folder, with_common("SELECT month, feature, count(*) AS f FROM fc GROUP BY ALL"))
    per_month = collections.defaultdict(dict)
    for r in rows:
        m = r["month"].date() if hasattr(r["month"], "date") else r["month"]
        per_month[m][r["feature"]] = r["f"]
    got = {(r.month, r.feature): r.est_count for r in reports.frequent_features_approx(spark, folder).collect()}
    for m, feats in per_month.items():
        n = sum(feats.values())
        for feat, f in feats.items():
            if f >= 0.05 * n:
                assert (m, feat) in got
            if f < 0.04 * n:
                assert (m, feat) not in got
            if (m, feat) in got:
                assert f - 0.01 * n <= got[(m, feat)] <= f


def test_stratified_sample_counts_and_membership(spark, folder):
    sample = reports.stratified_complaint_sample(spark, folder, k=100, seed=3)
    again = reports.stratified_complaint_sample(spark, folder, k=100, seed=3)
    got = sample.collect()
    sizes = collections.Counter(r.product_key for r in got)
    exact = {
        r["k"]: r["n"]
        for r in duckdb_result(folder, with_common("SELECT lower(product) AS k, count(*) AS n FROM typed WHERE product IS NOT NULL GROUP BY 1"))
    }
    assert dict(sizes) == {k: min(100, n) for k, n in exact.items()}
    drawn = collections.Counter((r.source_file, r.line_no, r.complaint_id, r.rating) for r in got)
    available = collections.Counter(
        {
            (r["source_file"], r["line_no"], r["complaint_id"], None if pd.isna(r["rating"]) else int(r["rating"])): r["n"]
            for r in duckdb_result(
                folder,
                with_common(
                    "SELECT source_file, line_no, complaint_id, rating, count(*) AS n FROM typed "
                    "WHERE product IS NOT NULL GROUP BY ALL"
                ),
            )
        }
    )
    assert all(available[k] >= c for k, c in drawn.items())
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_matrix_cells_equal_report(spark, small_dir):
    report = reports.stability_report(spark, small_dir)
    matrix = reports.stability_matrix(spark, small_dir)
    cells = {}
    for r in matrix.collect():
        for label, v in r.asDict().items():
            if label != "product" and v is not None:
                cells[(r.product, label)] = v
    expected = {
        (r.product, f"{r.month.month}/{r.month.year % 100:02d}"): r.stability_ratio
        for r in report.collect()
        if r.stability_ratio is not None
    }
    assert cells.keys() == expected.keys()
    assert all(math.isclose(cells[k], expected[k]) for k in cells)
    labels = matrix.columns[1:]
    assert labels == sorted(labels, key=lambda s: (int(s.split("/")[1]), int(s.split("/")[0])))
