"""Upload parsing against a character-by-character parser of the same rules."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from complaintlens.plans import uploads as upload_jobs

HEADER = "Id,Date,Mode,Product,Feature,ResponseTime,Rating"
FIELDS = ("complaint_id", "date_text", "mode", "product", "feature", "response_time", "rating")


def brute_force_split(line):
    """Fields of a line, or None when a quote never closes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None
                ch = line[i]
                if ch == '"' and i + 1 < n and line[i + 1] == '"':
                    value.append('"')
                    i += 2
                elif ch == "\\" and i + 1 < n and line[i + 1] == '"':
                    value.append('"')
                    i += 2
                elif ch == '"':
                    i += 1
                    break
                else:
                    value.append(ch)
                    i += 1
            while i < n and line[i] != ",":
                value.append(line[i])
                i += 1
            fields.append("".join(value))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def brute_force(rows):
    parsed, malformed = {}, {}
    for file_name, line_no, line in rows:
        if line.endswith("\r"):
            line = line[:-1]
        if line_no == 1 and line.startswith("﻿"):
            line = line[1:]
        if line == "" or line == HEADER:
            continue
        fields = brute_force_split(line)
        if fields is None:
            malformed[(file_name, line_no)] = ("unclosed_quote", None)
            continue
        if len(fields) != 7:
            malformed[(file_name, line_no)] = ("short" if len(fields) < 7 else "long", len(fields))
        parsed[(file_name, line_no)] = tuple(fields[i] if i < len(fields) else None for i in range(7))
    return parsed, malformed


@pytest.fixture(scope="module")
def odd_lines(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "upload_lines.parquet")).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


def test_parse_matches_brute_force(spark, odd_dir, odd_lines):
    expected, _ = brute_force(odd_lines)
    got = {
        (r["file_name"], r["line_no"]): tuple(r[f] for f in FIELDS)
        for r in upload_jobs.parse_upload_lines(spark, odd_dir).collect()
    }
    assert got == expected


def test_malformed_matches_brute_force(spark, odd_dir, odd_lines):
    _, expected = brute_force(odd_lines)
    got = {
        (r["file_name"], r["line_no"]): (r["reason"], r["field_count"])
        for r in upload_jobs.malformed_upload_lines(spark, odd_dir).collect()
    }
    assert got == expected
    assert {v[0] for v in got.values()} >= {"short", "long"}


def test_hand_made_lines(spark):
    # Made-up upload lines for the test, one per parsing rule.
    rows = [
        ("f.csv", 1, "﻿" + HEADER + "\r"),
        ("f.csv", 2, '1,1/5/13,Phone,"Savings, Plus","say ""hi""",2,5'),
        ("f.csv", 3, '2,1/5/13,Phone,Savings,"esc \\"q\\" here",2,5\r'),
        ("f.csv", 4, "3,1/5/13,Phone,Savings"),
        ("f.csv", 5, "4,1/5/13,Phone,Savings,Login,2,5,extra"),
        ("f.csv", 6, ""),
        ("f.csv", 7, '5,1/5/13,Phone,"unclosed,2,5'),
        ("f.csv", 8, HEADER),
        ("f.csv", 9, ',,,,,,'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    from complaintlens.sources import uploads

    got = {r["line_no"]: tuple(r[f] for f in FIELDS) for r in uploads.parse_upload_lines(df).collect()}
    assert got == {
        2: ("1", "1/5/13", "Phone", "Savings, Plus", 'say "hi"', "2", "5"),
        3: ("2", "1/5/13", "Phone", "Savings", 'esc "q" here', "2", "5"),
        4: ("3", "1/5/13", "Phone", "Savings", None, None, None),
        5: ("4", "1/5/13", "Phone", "Savings", "Login", "2", "5"),
        9: ("", "", "", "", "", "", ""),
    }
    bad = {r["line_no"]: (r["reason"], r["field_count"]) for r in uploads.malformed_upload_lines(df).collect()}
    assert bad == {4: ("short", 4), 5: ("long", 8), 7: ("unclosed_quote", None)}


def test_store_loads_each_file_once(spark, odd_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "uploads")
    first = upload_jobs.upload_files_to_store(spark, odd_dir, store)
    n = first.count()
    assert n == upload_jobs.parse_upload_lines(spark, odd_dir).count()
    again = upload_jobs.upload_files_to_store(spark, odd_dir, store)
    assert again.count() == n
    assert again.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
