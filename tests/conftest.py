import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from docgraph.schema import MESSAGE_SCHEMA
from docgraph.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docgraph-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="docgraph-test-")


def make_messages(spark, topic, values, partition=0, first_offset=0, offsets=None):
    """Message rows for a list of document texts (offsets count up from ``first_offset``)."""
    offs = offsets or list(range(first_offset, first_offset + len(values)))
    rows = [(topic, partition, int(o), None, v) for o, v in zip(offs, values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
