"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flows", "flows_late", "flows_lab", "detector_scores", "detectors", "experiment_runs",
          "experiment_features", "cv_trials")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, pd._libs.missing.NAType):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, root: str, key: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-9) -> int:
    """Rows of the Spark result equal the SQL rows (any order, floats within tolerance).

    Rows are matched on ``key`` columns when given, else on all columns.
    Returns the number of rows compared."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != reference {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]

        def k(r):
            return tuple(r[i] for i in idx)

        wd = {k(r): r for r in w}
        assert len(wd) == len(w), "reference key not unique"
        for r in g:
            assert k(r) in wd, f"unexpected key {k(r)}"
            ref = wd[k(r)]
            for c, a, b in zip(cols, r, ref):
                assert _close(a, b, rel, abs_), f"key {k(r)} column {c}: {a!r} != {b!r}"
    else:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
        for r, ref in zip(g, w):
            for c, a, b in zip(cols, r, ref):
                assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in {r} vs {ref}"
    return len(g)
