from __future__ import annotations

import os

import pytest

from skyloom.operators import distribution
from skyloom.session import get_session
from skyloom.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a target table that has not been created yet."""
    return Table(spark, tmp_path, "target")


@pytest.fixture
def small_keys_are_hot(monkeypatch) -> None:
    """Lower the hot-key threshold and sample every row so that small datasets trigger skew handling."""
    monkeypatch.setattr(distribution, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(distribution, "HOT_KEY_SAMPLE", 1.0)
