"""Every job with a DuckDB restatement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tests.conftest import data_root
from textyard.plans import arrivals, corpus, documents, files, history, incremental, moves, phrases, records, related, runs, storage, vocabulary
from textyard.streaming import queries as streams

MODULES = [corpus, records, runs, arrivals, files, documents, history, incremental, storage, vocabulary, phrases, moves, related, streams]
TABLES = ["text_lines", "salary_lines", "count_lines", "job_runs", "input_files", "documents"]


def _jobs():
    found = []
    for mod in MODULES:
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and getattr(mod, attr):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=fn.__name__))
    return found


def _folders():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")
            if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(t):
    return tuple((v is not None, str(type(v)), v) for v in t)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _connect(folder):
    """DuckDB with the tables of ``folder``, each a file or a folder of part files."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            parts = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{parts}')")
    return con


def _assert_same(got, want):
    got, want = _sorted(got), _sorted(want)
    assert len(got) == len(want)
    for g, w in ((g, w) for g, w in zip(got, want) if g != w):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9)
            else:
                assert a == b


def assert_same_as_sql(df, sql, folder):
    """The rows of ``df`` are those of ``sql`` over the tables in ``folder``."""
    with _connect(folder) as con:
        _assert_same(df.collect(), con.execute(sql).fetchall())


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    if not os.path.isdir(request.param):
        pytest.skip(f"no test tables in {request.param}")
    con = _connect(request.param)
    yield request.param, con
    con.close()


@pytest.mark.parametrize("job,sql", _jobs())
def test_job_matches_sql(spark, folder, job, sql):
    path, con = folder
    _assert_same(job(spark, path).collect(), con.execute(sql).fetchall())
