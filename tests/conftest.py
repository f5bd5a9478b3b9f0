import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("app_users", "core_transactions", "remittances", "user_documents")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerloom-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    return con


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted(
        (tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in con.sql(sql).fetchall()), key=repr
    )
