"""Response time targets and outdated answers on small made-up rows."""

import datetime as dt
import random
from fractions import Fraction

from complaintlens.operators.asof import HOUR, events_so_far
from complaintlens.operators.reviews import outdated_report_answers
from complaintlens.operators.targets import response_time_targets


def best_target(rows):
    """The target of one feature's (response_time, rating) rows by trying every time."""
    found = []
    for t in {time for time, _ in rows}:
        sides = [[r for time, r in rows if time <= t], [r for time, r in rows if time > t]]
        if min(map(len, sides)) >= 5:
            means = [Fraction(sum(s), len(s)) for s in sides]
            if means[0] > means[1]:
                found.append((sum((r - m) ** 2 for s, m in zip(sides, means) for r in s), t, len(sides[0]), len(sides[1])))
    return min(found)[1:] if found else None


def test_targets_equal_trying_every_time(spark):
    draw = random.Random(4)
    groups = {
        "tie": [(t, r) for t, r in zip(range(15), [9] * 5 + [5] * 5 + [1] * 5)],
        "equal ratings": [(t, 3) for t in range(20)],
        "too few": [(1, 9), (2, 1)],
        "slower is better": [(t, t) for t in range(20)],
        "far apart": [(t, 9 if t < 0 else 2) for t in (-(2**31), -7, -5, -4, -1, 0, 5000, 10**9, 2**31 - 2, 2**31 - 1)],
        "large ratings": [(t, 2**31 - 1 - (t > 6)) for t in range(14)],
    }
    groups |= {f"drawn {k}": [(draw.randrange(12) * 3000, draw.randrange(1, 6)) for _ in range(60)] for k in range(20)}
    rows = [("p", f, t, r) for f, own in groups.items() for t, r in own]
    complaints = spark.createDataFrame(rows, "product_key string, feature string, response_time int, rating int")
    got = {r["feature"]: (r["target"], r["fast_complaints"], r["slow_complaints"]) for r in response_time_targets(complaints).collect()}
    assert got == {f: best for f, own in groups.items() if (best := best_target(own))}
    assert got["tie"][0] == 4 and "too few" not in got
    assert response_time_targets(complaints.limit(0)).count() == 0


def test_answers_count_what_had_arrived(spark):
    month, at = dt.date(2020, 1, 1), lambda hour: dt.datetime(2020, 2, 1 + hour // 24, hour % 24)
    complaints = [("p", month, f, 10, rating, at(hour)) for f, rating, hour in (("a", 3, 5), ("b", 5, 40), ("b", 5, 40))]
    requests = [(1, at(4), "p", month), (2, at(5), "p", month), (3, at(39), "p", month), (4, at(40), "p", month), (5, at(50), "q", month)]
    got = outdated_report_answers(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, product_key string, month date"),
        spark.createDataFrame(complaints, "product_key string, month date, feature string, response_time int, rating int, received_at timestamp"),
        spark.createDataFrame([], "product_key string, feature string, unit_cost int"),
    )
    rows = {r["request_id"]: (r["complaints_then"], r["complaints_now"], r["best_then"], r["best_now"], r["outdated"]) for r in got.collect()}
    assert rows == {1: (0, 3, None, "b", True), 2: (1, 3, "a", "b", True), 3: (1, 3, "a", "b", True), 4: (3, 3, "b", "b", False)}


def test_events_so_far_of_repeated_and_incomplete_rows(spark):
    draw, start = random.Random(5), dt.datetime(1969, 12, 31, 20)
    times = [None, *(start + dt.timedelta(minutes=20 * k) for k in range(40))]
    events = [(draw.choice(["a", "b", None]), draw.choice(times), draw.choice([1, 2, None])) for _ in range(300)]
    rows = [(draw.choice(["a", "b", "c", None]), draw.choice(times)) for _ in range(60)] * 2
    events_table = spark.createDataFrame(events, "k string, t timestamp, v int")
    rows_table = spark.createDataFrame(rows, "k string, at timestamp")

    def counted(k, at, keys):
        own = [v for key, t, v in events if at and t and t <= at and (not keys or key and key == k)]
        return k, at, len(own), sum(v or 0 for v in own)

    for keys in (["k"], []):
        got = events_so_far(rows_table, events_table, keys, "at", "t", HOUR, ("v",)).select("row.k", "row.at", "so_far", "v_so_far").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str(counted(k, at, keys)) for k, at in rows)
