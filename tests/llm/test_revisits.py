"""Not-modified revisits of made-up captures."""

from __future__ import annotations

import datetime as dt
import random

from textyard.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, site string"
T0 = dt.datetime(2026, 3, 1)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_validators_and_headers(spark):
    rows = [
        (1, "http://A.com:80/x/#top", _at(0), 200, {"ETag": '"2"', "Content-Type": "text/html", "Age": "1", "etag": '"2"'}),
        (2, "https://a.com/x", _at(5), 304, {"etag": 'W/"2"', "content-type": "no", "Age": "9", "New": "y"}),
        (3, "a.com/x", _at(9), 304, {"ETag": '"3"'}),
        (4, "a.com/x", _at(0), 304, {"ETag": '"2"'}),
        (5, "http://b.com/", _at(0), 200, None),
        (6, "http://b.com", _at(200_000), 304, None),
        (7, None, _at(1), 304, {}),
        (8, "http://b.com", None, 304, {}),
        (9, "http://b.com", _at(100_000), 500, {}),
        (10, "http://b.com", _at(100_001), None, {}),
    ]
    found = resolve_revisits(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = {r.record_id: (r.refers_to, r.outcome, r.headers) for r in found.collect()}
    assert got == {
        2: (1, "resolved", {"etag": 'W/"2"', "content-type": "text/html", "age": "9", "new": "y"}),
        3: (1, "changed", None),
        4: (None, "missing", None),
        6: (5, "unchecked", {}),
        7: (None, "missing", None),
        8: (None, "missing", None),
    }


def test_latest_earlier_response_over_many_days(spark):
    rng = random.Random(9)
    rows = [
        (i, f"http://{rng.choice(['hot', 'hot', 'hot', 'b', 'c'])}.com/", _at(rng.randint(0, 40) * 21_600 + rng.randint(0, 1)),
         rng.choice([200, 304, 304]), {}, "x")
        for i in range(600)
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = {
        i: max(((t, j) for j, u, t, s, *_ in rows if u == url and s == 200 and t < at), default=(None, None))[1]
        for i, url, at, status, *_ in rows if status == 304
    }
    assert {r.record_id: r.refers_to for r in resolve_revisits(frame).collect()} == want
    assert resolve_revisits(frame.limit(0)).count() == 0


def test_responses_stored_twice_answer_a_revisit_once(spark):
    rows = [(1, "http://a.com/", _at(0), 200, {"etag": "1"}, "x")] * 2 + [(2, "http://a.com/", _at(9), 304, {"etag": "1"}, "x")]
    assert [r.refers_to for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()] == [1]
