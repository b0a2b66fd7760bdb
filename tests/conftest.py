import math
import os
import sys
import tempfile
import time
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root(scale: str) -> str:
    """Folder of one scale of the landed tables (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="railcast-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("railcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="railcast-test-")


def normalize(value, places: int = 6):
    """Comparable form of a collected value: floats rounded, NaN as a token."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def as_bag(rows, places: int = 6):
    out = [tuple(normalize(v, places) for v in row) for row in rows]
    return sorted(out, key=repr)


def duck_views(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [
        "station_file", "weather_responses", "quake_index", "quake_reports",
        "weather_snapshots", "osm_responses", "boundaries",
    ]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
