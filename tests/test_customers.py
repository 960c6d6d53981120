"""Jobs about customers, clean lines and level shifts, against plain Python over the tables with odd rows."""

import collections
import datetime as dt
import itertools
import math
import os
import random
import tempfile

import pytest

from complaintlens.operators import chains, cleaning, shifts
from complaintlens.operators import customers as complainants
from complaintlens.operators.asof import with_following
from complaintlens.plans import cleaning as cleaning_jobs
from complaintlens.plans import customers, reports
from complaintlens.plans.result_sql import result_sql, with_common
from complaintlens.sources import store
from tests.compare import duckdb_result

CHAINS = result_sql("time_to_next_complaint").split("\nchains AS")[0].rstrip().rstrip(",")
LINKED = """
SELECT customer_id, product_key, channel, complaint_id, received_at FROM complaints JOIN links USING (complaint_id)
ORDER BY customer_id, received_at, complaint_id"""
MONTHLY = with_common("""links AS (SELECT DISTINCT complaint_id, customer_id FROM complaint_customers WHERE customer_id IS NOT NULL)
SELECT DISTINCT customer_id, lower(trim(product, E' \\t\\n\\r')) AS product, CAST(month AS VARCHAR) AS month, lower(trim(feature, E' \\t\\n\\r')) AS feature
FROM typed JOIN links USING (complaint_id) WHERE product IS NOT NULL AND month IS NOT NULL""")


@pytest.fixture(scope="module")
def linked(odd_dir):
    return duckdb_result(odd_dir, CHAINS + LINKED)


@pytest.fixture(scope="module")
def monthly(odd_dir):
    return duckdb_result(odd_dir, MONTHLY)


def test_channel_paths_are_all_frequent_subsequences(spark, odd_dir, linked):
    chains = collections.defaultdict(list)
    for r in linked:
        chains[r["customer_id"], r["product_key"]].append(r["channel"])
    chains = [c for c in chains.values() if len(c) > 1]

    def goes_through(chain, path):
        rest = iter(chain)
        return all(channel in rest for channel in path)

    want, level = {}, [()]
    channels = sorted({c for chain in chains for c in chain})
    while level:
        found = {}
        for path in (p + (c,) for p in level for c in channels):
            n = sum(goes_through(chain, path) for chain in chains)
            if n >= 10 and n >= 0.01 * len(chains):
                found[path] = n
        want |= found
        level = list(found)
    got = {tuple(r["path"]): r for r in customers.channel_paths(spark, odd_dir).collect()}
    assert {p: r["chains"] for p, r in got.items()} == {p: n for p, n in want.items() if len(p) > 1}
    assert all(math.isclose(r["share"], r["chains"] / len(chains)) for r in got.values())


def test_trouble_sources_are_the_long_run_shares_of_a_walk(spark, odd_dir, linked):
    moves, products = collections.defaultdict(set), sorted({r["product_key"] for r in linked})
    for a, b in zip(linked, linked[1:]):
        if a["customer_id"] == b["customer_id"] and a["product_key"] != b["product_key"]:
            moves[b["product_key"], a["product_key"]].add(a["customer_id"])
    weights = collections.Counter()
    for (source, _), who in moves.items():
        weights[source] += len(who)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(200):
        new = dict.fromkeys(products, 0.0)
        for (source, target), who in moves.items():
            new[target] += 0.85 * scores[source] * len(who) / weights[source]
        rest = (1 - sum(new.values())) / len(products)
        scores = {p: s + rest for p, s in new.items()}
    got = {r["product_key"]: r for r in customers.trouble_sources(spark, odd_dir).collect()}
    assert set(got) == set(products)
    for product, row in got.items():
        assert math.isclose(row["score"], scores[product], rel_tol=1e-6)
        moved_on = {c for (_, earlier), who in moves.items() if earlier == product for c in who}
        assert row["customers_moving_on"] == len(moved_on)


def test_features_complained_together(spark, odd_dir, monthly):
    baskets = collections.defaultdict(set)
    for r in monthly:
        if isinstance(r["feature"], str):
            baskets[r["customer_id"]].add(r["feature"])
    total, enough = len(baskets), max(10, 0.005 * len(baskets))
    single = {f: n for f, n in collections.Counter(f for b in baskets.values() for f in b).items() if n >= enough}
    want, level = {}, [(f,) for f in sorted(single)]
    while level:
        found = {}
        for items in (s + (f,) for s in level for f in sorted(single) if f.encode() > s[-1].encode()):
            n = sum(b.issuperset(items) for b in baskets.values())
            if n >= enough:
                found[items] = n
        want |= found
        level = list(found)
    got = {tuple(r["features"]): r for r in customers.features_complained_together(spark, odd_dir).collect()}
    assert {s: r["customers"] for s, r in got.items()} == want and want
    for items, row in got.items():
        assert math.isclose(row["lift"], row["customers"] / total / math.prod(single[f] / total for f in items), rel_tol=1e-9)


def test_features_of_a_customer_are_kept_as_one_list(spark, monkeypatch):
    kept, month = [], dt.date(2020, 1, 1)
    about = [["wifi", " WiFi ", "card"]] * 20 + [["card", "app"]] * 5 + [["app", None]] * 15
    rows = [(f"c{k}-{n}", month, "p", feature) for k, features in enumerate(about) for n, feature in enumerate(features)]
    typed = spark.createDataFrame(rows * 2 + [(None, month, "p", "app"), ("x", None, "p", "app")], "complaint_id string, month date, product string, feature string")
    links = [(r[0], int(r[0][1:].split("-")[0])) for r in rows] * 2 + [("c0-0", None), (None, 1), ("x", 99)]
    monkeypatch.setattr(complainants, "stored", lambda df, purpose: kept.append(store.stored(df, purpose)) or kept[-1])
    links = spark.createDataFrame(links, "complaint_id string, customer_id long")
    got = complainants.features_complained_together(typed, links).collect()
    assert [(r["features"], r["customers"], round(r["lift"], 9)) for r in got] == [(["card", "wifi"], 20, 1.6)]  # 20 / 40 / (25 / 40 * 20 / 40)
    assert max(df.count() for df in kept) == 40
    assert complainants.features_complained_together(typed.limit(0), links).count() == 0


def test_complainants_of_any_period_within_the_bound(spark, odd_dir, monthly):
    who = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in monthly:
        who[r["product"]][r["month"]].add(r["customer_id"])
    work = tempfile.mkdtemp(prefix="run-")
    got = {(r["product"], str(r["from_month"]), str(r["to_month"])): r["customers"] for r in customers.complainants_by_period(spark, odd_dir, work).collect()}
    want = {}
    for product, months in who.items():
        for k, first in enumerate(sorted(months)):
            seen = set()
            for last in sorted(months)[k:]:
                seen |= months[last]
                want[product, first, last] = len(seen)
    assert set(got) == set(want)
    assert max(abs(got[k] - n) / n for k, n in want.items()) <= 0.05
    # Summaries of complaints that are already in there change nothing.
    again = customers.complainants_by_period(spark, odd_dir, work).collect()
    assert {(r["product"], str(r["from_month"]), str(r["to_month"])): r["customers"] for r in again} == pytest.approx(got, rel=0.02)


def test_cuts_are_the_cheapest_division():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.choice([5, 7, 8, 9, 12])
        values = [draw.choice([0, 0, 5, 6, 20]) + (30 if k > n // 2 else 0) * draw.randint(0, 1) for k in range(n)]
        noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
        options = []
        for k in range(n // 3):
            for cuts in itertools.combinations(range(1, n), k):
                parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
                if min(map(len, parts)) >= 3:
                    cost = sum((v - sum(p) / len(p)) ** 2 for p in parts for v in p) + 3 * math.log(n) * noise * k
                    options.append((round(cost, 6), k, list(cuts)))
        assert shifts.best_cuts(values, shortest=3) == (min(options)[2] if n >= 6 else [])
        assert shifts.best_cuts([2 * v for v in values], shortest=3) == shifts.best_cuts(values, shortest=3)


def test_level_shifts_of_products(spark, small_dir):
    report = collections.defaultdict(dict)
    for r in reports.stability_report(spark, small_dir).collect():
        report[r["product"]][r["month"]] = r["actual"]
    want = {(p, sorted(m)[cut]) for p, m in report.items() for cut in shifts.best_cuts([m[k] for k in sorted(m)])}
    got = reports.complaint_level_shifts(spark, small_dir).collect()
    assert {(r["product"], r["month"]) for r in got} == want and len(got) == len(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_are_all_pairs_within_two_edits(spark):
    draw = random.Random(8)
    known = ["".join(draw.choice("abé") for _ in range(draw.randint(0, 14))) for _ in range(60)]
    names = ["".join(draw.choice("abé") for _ in range(draw.randint(0, 14))) for _ in range(60)] + [None, known[0]]
    for name in known:
        at = draw.randint(0, len(name))
        names.append(name[:at] + draw.choice(["", "a", "xy"]) + name[at + draw.randint(0, 2) :])
    found = cleaning.similar_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in known], "name string"))
    got = sorted(tuple(r) for r in found.collect())
    assert got == sorted((n, k, edits(n, k)) for n in set(names) - {None} for k in set(known) if edits(n, k) <= 2)


def test_clean_table_holds_every_usable_line_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-")
    cleaning_jobs.clean_complaint_table(spark, odd_dir, out)
    got = cleaning_jobs.clean_complaint_table(spark, odd_dir, out).collect()  # replaces the first
    lines = duckdb_result(odd_dir, CHAINS.split("\ncomplaints AS")[0].rstrip().rstrip(",") + " SELECT source_file, line_no, product FROM latest")
    known = {r["p"] for r in duckdb_result(odd_dir, with_common("SELECT DISTINCT lower(trim(product, E' \\t\\n\\r')) AS p FROM customers"))}
    current = store.current_folder(spark, out)
    quarantine = {(r["source_file"], r["line_no"]): r["reason"] for r in store.read_stored(spark, f"{current}/quarantine").collect()}
    assert set(quarantine.values()) <= {"month_missing", "month_invalid", "product_missing"} and quarantine
    usable = {(r["source_file"], r["line_no"]): r["product"] for r in lines if (r["source_file"], r["line_no"]) not in quarantine}
    assert {(r["source_file"], r["line_no"]): r["original_product"] for r in got} == usable and len(got) == len(usable)
    right = {}
    for r in got:
        name = r["original_product"].strip(" \t\n\x0b\f\r").lower()
        if name not in right:
            near = sorted((edits(name, k), k.encode(), k) for k in known if edits(name, k) <= 2)
            right[name] = name if name in known or not near else near[0][2]
        assert r["product"] == right[name]
    assert any(name != product for name, product in right.items())
    assert len(os.listdir(out)) == 3


def _random_complaints(spark):
    draw = random.Random(4)
    start = dt.datetime(2018, 1, 1)
    rows = [
        (f"c{k}", draw.randrange(60), draw.choice("pq"), draw.choice(["email", "phone", "branch"]), start + dt.timedelta(hours=draw.randrange(9000)))
        for k in range(600)
    ]
    return spark.createDataFrame(rows, "complaint_id string, customer_id long, product_key string, channel string, received_at timestamp")


def test_channel_paths_move_no_chains_once_these_are_rows(spark):
    linked = _random_complaints(spark)
    long, short = ({(tuple(r["path"]), r["chains"], r["share"]) for r in chains.channel_paths(linked, 10, 0.05, long_chains=x).collect()} for x in (True, False))
    assert long == short and max(len(path) for path, *_ in long) > 3


def test_chains_through_the_same_channels_are_looked_at_once(spark, monkeypatch):
    start, kept = dt.datetime(2018, 1, 1), {}
    ways = [["email", "phone"]] * 30 + [["phone", "email", "phone"]] * 20 + [["branch"]] * 9
    rows = [(f"c{k}-{n}", k, "p", channel, start + dt.timedelta(hours=n)) for k, way in enumerate(ways) for n, channel in enumerate(way)]
    linked = spark.createDataFrame(rows, "complaint_id string, customer_id long, product_key string, channel string, received_at timestamp")
    monkeypatch.setattr(chains, "stored", lambda df, purpose: kept.setdefault(purpose, []).append(store.stored(df, purpose)) or kept[purpose][-1])
    got = {tuple(r["path"]): (r["chains"], r["share"]) for r in chains.channel_paths(linked, long_chains=False).collect()}
    both, some = (50, 1.0), (20, 0.4)
    assert got == {("email", "phone"): both, ("phone", "email"): some, ("phone", "phone"): some, ("phone", "email", "phone"): some}
    assert sorted(r["chains"] for r in kept["chains"][0].collect()) == [20, 30]
    nothing = chains.channel_paths(linked.where("channel = 'branch'"), long_chains=False)
    assert nothing.dtypes == [("path", "array<string>"), ("chains", "bigint"), ("share", "double")] and nothing.count() == 0


def test_following_complaints_are_the_same_with_one_move(spark):
    linked = _random_complaints(spark)
    keys = ["customer_id", "product_key"]
    once = with_following(linked, keys, "received_at", "complaint_id", None)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(str, once.collect())) == sorted(map(str, with_following(linked, keys, "received_at", "complaint_id").collect()))


def test_customers_with_very_many_complaints_get_buckets(spark, monkeypatch):
    links = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", None)], "complaint_id string, customer_id long")
    assert chains.bucket_width(links) is None
    monkeypatch.setattr(chains, "CUSTOMER_COMPLAINTS", 1)
    assert chains.bucket_width(links) > 0
