import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from welltide.session import DEFAULT_CONF


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("welltide-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def at(seconds: float) -> dt.datetime:
    """A time ``seconds`` after 2026-03-02 00:00 UTC, as a naive UTC datetime."""
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


SAMPLE_SCHEMA = ("metric string, job string, instance string, method string, endpoint string, "
                 "status_code string, cpu string, mode string, le double, ts timestamp, "
                 "value double")


def sample(metric, t, value, job="forecast-api", instance="api-0:8000", method="", endpoint="",
           status_code="", cpu="", mode="", le=None):
    return (metric, job, instance, method, endpoint, status_code, cpu, mode, le, at(t), float(value))
