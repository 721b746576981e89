import os
from contextlib import contextmanager

import pytest
from riskflow.session import build_session
from riskflow.sources.warehouse import Warehouse
from tests import platform_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose results that depend on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "8g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small platform dataset with many ties, nulls, duplicates and orphaned foreign keys."""
    return platform_data.write_dirty_platform(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return platform_data.write_platform(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the code paths for large datasets.

    Constants are patched by name, so the keys below must be updated when a constant is renamed.
    """
    thresholds = {
        "joins.BROADCAST_BYTES": -1,
        "joins.ROWS_PER_TASK": 20,
        "joins.LISTED_KEYS": 1,
        "medians.VALUES_PER_GROUP": 8,
        "drift_checks.FEW_REFERENCES": 1,
        "drift_checks.SHARD_ROWS": 25,
        "drift_checks.REFERENCES_PER_LANE": 3,
        "registry.INLINED_REIGNS": 1,
        "rolling_reference.LOOKAHEAD": 2,
        "rolling_reference.SEGMENT_BATCHES": 5,
        "scoring.SHARD_ROWS": 100,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"riskflow.operators.{name}", value)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that interrupts a job before its ``nth`` write to a table and fails all later writes."""

    @contextmanager
    def interrupt_before_write(table, nth: int = 1):
        original_append = Warehouse.append
        attempted_writes = []

        def append_or_raise(warehouse, target, rows):
            attempted_writes.append(target)
            if attempted_writes.count(table) >= nth:
                raise InterruptedError("stopped by the test")
            original_append(warehouse, target, rows)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "append", append_or_raise)
            yield

    return interrupt_before_write
