"""Run streaming queries as scheduled jobs: resume from the checkpoint, process all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from staymart.model import to_ddl
from staymart.operators.parallel import partition_count_for_scan
from staymart.session import get_conf_bytes, with_settings
from staymart.sources.archive import UnpackedLandingZone
from staymart.sources.csv_records import SMALL_FILE_BYTES
from staymart.sources.landing import LandingZone
from staymart.sources.storage import Folder, get_scratch_root
from staymart.sources.tables import (
    Outputs,
    Table,
    current_version,
    is_published,
    next_version,
    read_table,
)

REPLAY_ROUNDS = 3
# Approximate micro-batch size when processing a backlog. Progress is checkpointed after each micro-batch.
INCREMENT_BYTES = 64 << 30
# Number of report versions from a single run to retain for in-flight readers.
RETAINED_VERSIONS = 2
_CHECKPOINTS = "checkpoints"

RowFlow = Callable[[DataFrame], DataStreamWriter]
FileFlow = Callable[[DataFrame, LandingZone], DataStreamWriter]


class InboxSource:
    """Streams the files that have arrived in a directory since the last run from the same checkpoint."""

    def __init__(self, landing: LandingZone, checkpoint_dir: Folder):
        self._landing = landing
        self._checkpoint = checkpoint_dir

    def rows(self, columns: Mapping[str, str], flow: RowFlow) -> None:
        """Run ``flow`` over new Parquet files, read recursively with ``columns`` as the schema."""
        reader = (
            self._reader().schema(to_ddl(columns)).option("recursiveFileLookup", True)
        )
        self._catch_up(flow(reader.parquet(self._landing.folder.pattern)))

    def files(self, flow: FileFlow) -> None:
        """Run ``flow`` over the lines of the new CSV files."""
        spark = self._checkpoint.spark
        open_cost_key = "spark.sql.files.openCostInBytes"
        # Micro-batches arrive already partitioned, so small-file packing must be configured before the query starts.
        settings = {
            open_cost_key: str(
                min(get_conf_bytes(spark, open_cost_key), SMALL_FILE_BYTES)
            )
        }
        with self._landing.listing(), with_settings(spark, settings):
            self._catch_up(flow(self._landing.lines(self._reader()), self._landing))

    def _reader(self) -> DataStreamReader:
        # Effectively disable maxFileAge so that files with old modification times aren't skipped.
        return self._checkpoint.spark.readStream.options(
            maxBytesPerTrigger=INCREMENT_BYTES, maxFileAge="36500d"
        )

    def _catch_up(self, writer: DataStreamWriter) -> None:
        writer.option("checkpointLocation", self._checkpoint.path).trigger(
            availableNow=True
        ).start().awaitTermination()


class ReplaySource:
    """Replays a stored table through a query, to rebuild its outputs or test it before it goes live.

    Rows are delivered to a temporary inbox in several rounds, and the query is restarted for each. An empty table
    produces no rounds, so the query doesn't run.
    """

    def __init__(self, df: DataFrame, num_rounds: int = REPLAY_ROUNDS):
        self._table, self._waves = df, num_rounds

    def rows(self, columns: Mapping[str, str], flow: RowFlow) -> None:
        """Run ``flow`` over all rows."""
        with self._dealt() as (round_dirs, inbox, source):
            for round_dir in round_dirs:
                round_dir.rename(inbox.folder.unused("wave"))
                source.rows(columns, flow)

    def files(self, flow: FileFlow) -> None:
        """Run ``flow`` over all CSV files archived in the table."""
        with self._dealt() as (round_dirs, inbox, source):
            for round_dir in round_dirs:
                inbox.add(
                    round_dir.spark.read.schema(self._table.schema).parquet(
                        round_dir.pattern
                    )
                )
                source.files(flow)

    @contextmanager
    def _dealt(self) -> Iterator[tuple[list[Folder], UnpackedLandingZone, InboxSource]]:
        # Round-robin assignment balances the rounds, breaks event-time order and spreads duplicates across rounds.
        assigned_df = self._table.selectExpr(
            "*", f"pmod(monotonically_increasing_id(), {self._waves}) AS wave"
        )
        settings = {
            "spark.sql.shuffle.partitions": str(partition_count_for_scan(self._table))
        }
        with get_scratch_root(assigned_df.sparkSession).temporary(
            "replay"
        ) as temp_dir, with_settings(temp_dir.spark, settings):
            staging_dir = temp_dir / "waves"
            inbox = UnpackedLandingZone((temp_dir / "inbox").make())
            assigned_df.write.parquet(staging_dir.path, partitionBy="wave")
            round_dirs = [
                staging_dir / name
                for name in staging_dir.names()
                if name.startswith("wave=")
            ]
            yield round_dirs, inbox, InboxSource(inbox, temp_dir / "checkpoint")


class StreamJob:
    """A streaming job's input and output tables. Reads ``inbox_dir`` if given, otherwise replays ``source``."""

    def __init__(
        self,
        source: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        inbox_dir: str | None,
    ):
        self.outputs = Outputs(spark, output_dir)
        self.continues = bool(inbox_dir)
        self._input = (
            LandingZone(Folder(spark, inbox_dir))
            if inbox_dir
            else read_table(spark, data_dir, source)
        )

    def feed(self, table: Table) -> InboxSource | ReplaySource:
        """Return the source for the query that writes to ``table``.

        The checkpoint is stored with the table and reset with it, so it never tracks files whose rows were discarded.
        """
        if not self.continues:
            return ReplaySource(self._input)
        checkpoint_root = table.folder / _CHECKPOINTS
        return InboxSource(
            self._input,
            (current_version if is_published(checkpoint_root) else next_version)(
                checkpoint_root
            ),
        )

    def table(self, name: str, columns: Mapping[str, str]) -> Table:
        """Get or create an output table. A live job keeps its existing rows, while a replay truncates it."""
        table = Table(self.outputs / name, to_ddl(columns), RETAINED_VERSIONS)
        if not (self.continues and table.exists()):
            table.start_empty()
            next_version(table.folder / _CHECKPOINTS).make()
        return table
