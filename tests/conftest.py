import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("reelscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelscope-test-")


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")


def movies_df(spark, rows):
    return spark.createDataFrame(rows, "item_id BIGINT, title STRING, genres STRING")


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6) + 0.0) if not math.isnan(v) else (1, "nan")
    if isinstance(v, (list, tuple)):
        return (2, tuple(norm(x) for x in v))
    return (3, v)


def rows(records):
    return sorted(tuple(norm(v) for v in r) for r in records)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sql_folder(request, data_root):
    """A data folder, and a DuckDB connection with its tables as views."""
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("ratings", "movies", "catalog_updates", "rating_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con
