"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _loose(row):
    return tuple(f"{v:.4g}" if isinstance(v, float) else repr(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _close(left: list[tuple], right: list[tuple]) -> bool:
    return all(_same(a, b) for a, b in zip(left, right))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def compare(df, sql: str, base: str, limit: int = 5) -> tuple[bool, str]:
    """Multiset comparison of the two results; returns (equal, explanation)."""
    con = duck(base)
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return False, f"columns differ: sql {names} vs spark {df.columns}"
    want, have = Counter(expected), Counter(got)
    if want == have:
        return True, f"{len(got)} rows equal"
    if len(got) == len(expected) and _close(sorted(expected, key=_loose), sorted(got, key=_loose)):
        return True, f"{len(got)} rows equal within float tolerance"
    missing = list((want - have).elements())[:limit]
    extra = list((have - want).elements())[:limit]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows\n"
                   f"only in sql: {missing}\nonly in spark: {extra}")
