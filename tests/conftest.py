import os
import tempfile

import duckdb
import pytest

from tidings.session import build_session, use_checkpoint_root_if_unset

PROJECT_TABLES = ["chat_messages", "wire_records", "digests", "model_replies", "transactions", "publish_receipts"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidings-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_root_if_unset(session, tempfile.mkdtemp(prefix="tidings-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidings-test-")


def duck(table_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_folder}/{table}.parquet')")
    return con
