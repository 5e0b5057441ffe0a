from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staymart.session import with_settings
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, Doc, table


@pytest.fixture
def documents(spark) -> Callable[[list[Doc]], DataFrame]:
    """Return a factory for document DataFrames with extra columns that collide with the operators' column names."""

    def build(rows: list[Doc]) -> DataFrame:
        extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
        return spark.createDataFrame(table("doc_id:int64 text:string", rows)).select(
            "*", *extra_columns
        )

    return build


@pytest.fixture(scope="session")
def small_folder(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def small_docs(small_folder) -> list[Doc]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(small_folder / "documents.parquet").to_pylist()
    ]


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups of rows span batch boundaries."""
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield
