"""Every query that has reference SQL equals DuckDB over the same tables.

Runs on the smallest scale and on the `odd` copy, which has nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from rasterfold.plans import queries as q

TABLES = [
    "scene_files", "scene_pixels", "scene_axis_lat", "scene_axis_lon", "snow_state", "state_manifest",
    "snow_catalog", "published_features", "rgba_pixels", "image_corners", "explicit_scenes",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _null(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if _null(v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.value // 1000
            elif isinstance(v, datetime.date):
                v = pd.Timestamp(v).value // 1000
            elif hasattr(v, "item") and not isinstance(v, (list, tuple)):
                v = v.item()
            out.append(None if _null(v) else v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _numeric(df: pd.DataFrame) -> bool:
    return all(pd.api.types.is_numeric_dtype(t) for t in df.dtypes) and not df.isna().any().any()


def assert_same_numeric(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Large all-numeric results without nulls: sort both by every column and compare arrays."""
    a = got.to_numpy(dtype=np.float64)
    b = want.to_numpy(dtype=np.float64)
    a = a[np.lexsort(a.T[::-1])]
    b = b[np.lexsort(b.T[::-1])]
    assert np.allclose(a, b, rtol=1e-9, atol=1e-6)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    if len(got) > 50_000 and _numeric(got) and _numeric(want):
        assert_same_numeric(got, want)
        return
    for a, b in zip(normalise(got), normalise(want)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y or str(x) == str(y), (a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", q.reference_sql_names())
def test_query_equals_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(q, name)(spark, root).toPandas()
    want = duck(root).execute(q.reference_sql(name)).fetchdf()
    assert_same(got, want)
