"""Run DuckDB statements over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "tree_records", "hex_cells", "hex_metrics", "hex_covariates", "listed_trees", "canopy_cells",
    "zone_shapes", "field_plots", "model_terms", "model_calibration", "predictor_sheet", "tile_manifest",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_frames_match(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    expected = expected[cols]
    got = got.sort_values(list(key)).reset_index(drop=True)
    expected = expected.sort_values(list(key)).reset_index(drop=True)
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, f"{c} row {i}: {a!r} != {b!r}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c} row {i}: {a} != {b}"
            else:
                assert a == b, f"{c} row {i}: {a!r} != {b!r}"
