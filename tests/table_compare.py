"""Tables of the test data, and comparing results with SQL run by DuckDB."""

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("daily_action", "player_profile", "player_profile_other", "game_catalog", "action_events", "action_events_late")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v).replace("+00:00", "")
    return v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expect = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert df.columns == cols
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        rows.sort(key=key)
        expect.sort(key=key)
    assert len(rows) == len(expect)
    bad = [(a, b) for a, b in zip(rows, expect) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
