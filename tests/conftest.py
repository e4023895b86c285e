import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from stationlens.session import local_session

TABLES = ("readings", "reading_fixes", "station_lines", "inventory_lines", "dly_lines",
          "daily_summaries", "country_lines", "state_lines")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    odd = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the test data")
    return str(odd)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def normalize(value):
    import datetime
    import decimal
    import math
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value
    return value


def as_bag(rows):
    return sorted((normalize(tuple(r)) for r in rows), key=repr)
