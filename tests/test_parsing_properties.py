"""Month and whole-number rules against a plain-Python statement of them, on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from complaintlens.functions import whole_number, with_month


def py_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


def py_month(text):
    if text is None:
        return None
    parts = text.split("/")
    if len(parts) < 3:
        return None
    m, y = py_whole(parts[0]), py_whole(parts[2])
    if m is None or y is None or not 1 <= m <= 12:
        return None
    digits = len(parts[2].strip(" ").lstrip("+-"))
    if digits <= 2:
        y += 2000 if y < 70 else 1900
    elif digits != 4:
        return None
    return dt.date(y, m, 1) if y >= 1 else None


token = st.one_of(
    st.integers(-20, 3000).map(str),
    st.sampled_from(["", " ", "07", "+5", "-0", "4.5", "1e2", "12,5", "\t3", "3\n", "99999999999", "x"]),
    st.integers(0, 99).map(lambda i: f" {i} "),
)
date_text = st.one_of(
    st.none(),
    st.tuples(token, token, token).map("/".join),
    st.tuples(token, token).map("/".join),
    st.tuples(token, token, token, token).map("/".join),
    st.text(alphabet="0123456789/- +", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_month_and_numbers_match_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = with_month(df, "t", "month", 3, 0, 2).select("i", "t", "month", whole_number("t").alias("n")).collect()
    for r in rows:
        assert r.month == py_month(r.t), r.t
        assert r.n == py_whole(r.t), r.t
