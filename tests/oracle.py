"""Run a query and its DuckDB statement over the same Parquet tables and
compare the rows, ignoring order and rounding floats to 1e-6 relative."""

from __future__ import annotations

import math

import duckdb

TABLES = ("countries", "stations", "observations", "la_series", "la_values", "la_areas",
          "county_votes", "wages", "survey_layout", "survey_lines", "tweets", "code_answers",
          "text_lines", "education", "gdp", "lookups")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=repr)


def assert_same(actual, expected):
    a, e = canonical(actual), canonical(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
