from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from staymart.model import STAGED_COLUMNS, to_ddl
from staymart.session import get_session, with_settings
from staymart.sources.storage import Folder
from staymart.sources.tables import from_records
from tests.support import made_up
from tests.support.datasets import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Dataset:
    return Dataset(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, data_root, tmp_path_factory) -> Dataset:
    folder = tmp_path_factory.mktemp("awkward")
    return Dataset(
        spark,
        made_up.write_tables(
            folder, made_up.generate_edge_case_tables(), like=data_root / "sf0.001"
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, data_root, tmp_path_factory) -> Dataset:
    folder = tmp_path_factory.mktemp("empty")
    return Dataset(
        spark,
        made_up.write_tables(
            folder, made_up.make_empty_tables(), like=data_root / "sf0.001"
        ),
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def dataset(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return an output folder whose name contains special path and glob characters."""
    return Folder(spark, str(tmp_path / "out put [1] 100%"))


@pytest.fixture
def inputs(spark, data_root, tmp_path_factory) -> Callable[..., Dataset]:
    """Return a factory that builds an input dataset containing only the given tables."""

    def build(**tables: list[dict]) -> Dataset:
        folder = tmp_path_factory.mktemp("inputs")
        return Dataset(
            spark, made_up.write_tables(folder, tables, like=data_root / "sf0.001")
        )

    return build


@pytest.fixture
def frame(spark) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a flat DDL schema and row tuples."""

    def build(schema: str, rows: list) -> DataFrame:
        column_names = [column.split()[0].strip("`") for column in schema.split(", ")]
        return from_records(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return build


@pytest.fixture
def staged(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds staged rows from overrides to a default listing; ids default to the row index."""

    def build(*row_overrides: dict) -> DataFrame:
        rows = [
            made_up.listing(**({"stage_id": i} | overrides))
            for i, overrides in enumerate(row_overrides)
        ]
        return from_records(spark, rows, to_ddl(STAGED_COLUMNS))

    return build


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins, including those chosen by AQE."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, settings):
        yield
