import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "accidents", "state_population", "forecasts", "tennis_matches", "mentor_calls", "block_groups",
    "loan_applications", "layoffs", "stock_prices", "university_rankings", "ev_indicators",
    "energy_balance", "nuclear_production", "country_temperatures", "country_regions", "ev_patches",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkfolio-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sparkfolio-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sparkfolio-out-")


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        try:
            v = v.item()
        except Exception:
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9):
    """Compare two result tables ignoring row order, with a float tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    keys = keys or cols

    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
        idx = [cols.index(k) for k in keys]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))

    for a, b in zip(rows(got), rows(want)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                if isinstance(x, datetime.date) and isinstance(y, datetime.date) and type(x) is not type(y):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, (c, a, b)


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
