import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from eventloom.session import build_session

# Collected timestamps are rendered in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def feed_rows(folder: str, name: str) -> list[dict]:
    """A feed's rows as dicts with naive UTC arrival times."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    for r in rows:
        r["arrived"] = r["arrived"].replace(tzinfo=None)
    return rows


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="eventloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
