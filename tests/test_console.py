"""Console replay and request serving against their SQL statements, plus hand cases."""

import datetime as dt

import pytest

from complaintlens.operators import console
from complaintlens.plans import console as console_jobs
from complaintlens.plans.result_sql import result_sql
from tests.compare import assert_same_rows, duckdb_result, spark_rows

JOBS = [
    "console_session_replay",
    "serve_feature_requests",
    "serve_mode_requests",
    "stability_request_summary",
    "request_selection_counts",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(console_jobs, name)(spark, folder)
    expected = duckdb_result(folder, result_sql(name))
    assert_same_rows(spark_rows(df), expected, df.columns)


def test_replay_walks_each_session(spark):
    # Made-up console requests for the test, one session per situation.
    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, 1, t, "1", None, None, None),
        (2, 1, t, "5", None, None, "15"),
        (3, 1, t + dt.timedelta(1), "1", None, None, None),
        (4, 1, t + dt.timedelta(2), " 2", None, None, None),
        (5, 1, t + dt.timedelta(3), "1", None, None, None),
        (6, 2, t, "5", None, None, "-5"),
        (7, 2, t + dt.timedelta(1), "1", None, None, None),
        (8, 2, t + dt.timedelta(2), "5", None, None, "ten"),
        (9, 3, t, "4", None, None, None),
        (10, 3, t, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "request_id bigint, session_id bigint, requested_at timestamp, menu_option string, "
        "product_text string, month_text string, rate_text string",
    )
    got = {r["request_id"]: (r["seq"], r["status"], r["rate_pct"]) for r in console.session_replay(df).collect()}
    assert got == {
        1: (1, "served", 10),
        2: (2, "rate_changed", 15),
        3: (3, "served", 15),
        4: (4, "ended", None),
        5: (5, "after_exit", None),
        6: (1, "rate_changed", -5),
        7: (2, "served", -5),
        8: (3, "ended", None),
        9: (1, "folders_changed", None),
        10: (2, "ended", None),
    }


def _walk(requests):
    """Plain Python replay of one session's requests, in order."""
    out, rate, ended = {}, 10, False
    for seq, (rid, _, _, menu, rate_text) in enumerate(requests, start=1):
        def whole(t):
            if t is None or not t or not all(c.isdigit() for c in t.lstrip("+-")) or t.lstrip("+-") == "":
                return None
            v = int(t)
            return v if -(2**31) <= v < 2**31 else None

        option = whole(menu)
        if ended:
            out[rid] = (seq, option, "after_exit", None)
            continue
        new_rate = whole(rate_text) if option == 5 else None
        if option in (1, 2, 3):
            out[rid] = (seq, option, "served", rate if option == 1 else None)
        elif option == 4:
            out[rid] = (seq, option, "folders_changed", None)
        elif option == 5 and new_rate is not None:
            rate = new_rate
            out[rid] = (seq, option, "rate_changed", new_rate)
        else:
            ended = True
            out[rid] = (seq, option, "ended", None)
    return out


def test_replay_matches_a_plain_walk_over_long_sessions(spark):
    import random

    # Made-up console logs for the test: long sessions over many hours, with
    # requests sharing a time, rate changes and exits.
    rnd = random.Random(11)
    rows, expected = [], {}
    rid = 0
    for session in range(1, 9):
        t = dt.datetime(2021, 3, 1) + dt.timedelta(hours=session)
        reqs = []
        for _ in range(rnd.randint(1, 60)):
            rid += 1
            t += dt.timedelta(minutes=rnd.choice([0, 0, 5, 50, 130]))
            menu = rnd.choice(["1", "1", "2", "3", "4", "5", "5", "9", "", " 2", "q"] + (["1"] * 20 if session < 4 else []))
            rate_text = rnd.choice(["15", "-5", "0", "ten", " 8", "7"]) if menu == "5" else None
            reqs.append((rid, session, t, menu, rate_text))
        ordered = sorted(reqs, key=lambda r: (r[2], r[0]))
        expected.update(_walk(ordered))
        rows += [(r[0], r[1], r[2], r[3], None, None, r[4]) for r in reqs]
    df = spark.createDataFrame(
        rows,
        "request_id bigint, session_id bigint, requested_at timestamp, menu_option string, "
        "product_text string, month_text string, rate_text string",
    )
    got = {r.request_id: (r.seq, r.option, r.status, r.rate_pct) for r in console.session_replay(df).collect()}
    assert got == expected


def test_summary_at_many_rates_equals_the_report_at_each(spark):
    from complaintlens.operators import stability

    # Made-up counts, with no, zero and negative customers.
    grid = [(n, a) for n in (0, 1, 2, 9, 400) for a in (None, 0, 1, 7, 99, 100, 1234, -50)]
    baseline = spark.createDataFrame([("p", n, a) for n, a in grid], "product string, actual long, active_customers long")
    rates = [*range(-300, 1200, 7), 0, 10, 10, 2**31 - 1, -(2**31), 70_000]
    got = {r["rate_pct"]: tuple(r)[1:] for r in stability.summary_at_rates(baseline, spark.createDataFrame([(r,) for r in rates], "rate_pct int")).collect()}
    assert len(got) == len(set(rates))
    for rate in set(rates):
        expected = [None if a is None else int(abs(a * rate) // 100) * (1 if a * rate >= 0 else -1) for _, a in grid]
        over = sum(1 for (n, _), e in zip(grid, expected) if e and (e - n) / e < 0)
        assert got[rate] == (len(grid), over, expected.count(None), expected.count(0)), rate
