"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tablemill.operators.joins import BROADCAST_SETTING
from tablemill.session import build_session
from tablemill.sources.schemas import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables, write_table
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_rows.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Parametrize over the sample, edge-case and empty data directories. The edge-case run uses ``at_scale``."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(
        "medium_dir" if request.param == "sample" else f"{request.param}_dir"
    )


@pytest.fixture
def at_scale(spark):
    """Disable broadcast joins and AQE partition coalescing so that queries are planned as for large tables."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a function that gives the physical plans of all checkpoints and Parquet writes, then of the result."""
    df_class = type(spark.range(0))
    writer_class = type(spark.range(0).write)
    plans = []
    original_checkpoint = df_class.checkpoint
    original_parquet = writer_class.parquet

    def recording_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def recording_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(writer_class, "parquet", recording_parquet)
    monkeypatch.setattr(df_class, "checkpoint", recording_checkpoint)
    return lambda result_df: "".join([*plans, get_physical_plan(result_df)])
