"""Access to a directory of Parquet input tables from Spark, DuckDB and plain Python."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staymart import definitions


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self.database.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet(?)", [str(path)]
            )

    def run(
        self, job: Callable[..., DataFrame], *args: object, **kwargs: object
    ) -> DataFrame:
        return job(self.spark, str(self.folder), *args, **kwargs)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def defined(self, name: str) -> duckdb.DuckDBPyRelation:
        """Run the library's named SQL definition in DuckDB and return the result."""
        return self.database.cursor().sql(definitions.render_sql(name))
