"""The shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import pytest

import support
from trendcorr.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    support.data_root()
    session = build_session("local[4]", "trendcorr-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
