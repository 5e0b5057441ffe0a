"""Tests for CSV sources, tables and scratch storage. All file contents are synthetic."""

import csv
import io
import random
import uuid
from operator import length_hint
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    size,
    spark_partition_id,
)

from staymart.session import with_settings
from staymart.sources import csv_files, csv_records
from staymart.sources.archive import UnpackedLandingZone, _write_files
from staymart.sources.landing import LandingZone
from staymart.sources.storage import Folder, materialize, repeatable, get_scratch_root
from staymart.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.made_up import write_files

FILES_SCHEMA = "file_path string, csv_text string"
COLUMN_TYPES = dict.fromkeys("abc", "string")


@pytest.fixture
def mount(spark, tmp_path) -> Folder:
    """Mount the test directory under viewfs://, a scheme that only Hadoop file systems can open."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return Folder(spark, f"viewfs://{mount_table}/data")


def override_split_size(spark, split_bytes: int):
    """Return a context manager that sets the file split size and packs many splits into each task."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    return with_settings(spark, settings)


@pytest.mark.parametrize(
    "split_bytes, broadcasts", [(7, True), (60, False), (2**27, True)]
)
def test_csv_parsing_matches_standard_library(
    spark, tmp_path, mount, request, split_bytes, broadcasts
):
    rng = random.Random(8)
    # Deliberately malformed: stray and unclosed quotes, and quoted line breaks that span split boundaries.
    fragments = [
        "x",
        "é",
        ",",
        ",",
        "\n",
        "\r\n",
        ',"x\ny\r\n,z",',
        '\n"""\n"\n',
        ',x"y,',
    ]
    bodies = [
        "".join(rng.choices(fragments, k=80)) + rng.choice(["", '\n"open\nend'])
        for _ in range(25)
    ]
    header = '\ufeff\n"a",b,"c\nc"\r\n'
    write_files(
        tmp_path, {f"a+b 5%/{i}.csv": header + body for i, body in enumerate(bodies)}
    )

    expected = [
        (
            f"a+b 5%/{i}.csv",
            *[field or None for field in (record + [""] * 3)[:3]],
            len(record) > 3,
        )
        for i, body in enumerate(bodies)
        for record in csv.reader(io.StringIO(body, newline=""))
        if record
    ]
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    with override_split_size(spark, split_bytes):
        files_df = LandingZone(mount).read()
        records_df = csv_files.parse_typed_records(
            files_df, COLUMN_TYPES, {"c": "c\nc"}
        )
        assert_same_rows(
            records_df.withColumn("overlong_record", isnotnull("overlong_record")),
            expected,
        )
        assert (files_df.count() > 2 * len(bodies)) == (split_bytes < 100)


def test_large_file_is_split_across_tasks_and_parsed_correctly(spark, frame, mount):
    contents = {
        f"{n}.csv": "a,b\n" + "".join(f'{i},"{"x" * 90}\nx"\n' for i in range(n))
        for n in (10, 100_000)
    }
    # With this setting the split size depends on the selected files, and it changes once the block exits.
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
        files_df = (
            UnpackedLandingZone(mount / "landing")
            .add(frame(FILES_SCHEMA, list(contents.items())))
            .read()
        )
    records_df = csv_files.parse_typed_records(
        files_df, {"a": "bigint"}, {}
    ).withColumn("task", spark_partition_id())
    stats_df = records_df.groupBy("file_path").agg(
        count("*"), F.sum("a"), size(collect_set("task")) >= 3
    )
    assert_same_rows(
        stats_df,
        [("10.csv", 10, 45, False), ("100000.csv", 100_000, sum(range(100_000)), True)],
    )


@pytest.mark.parametrize("split_bytes", [150, 700, 2**27])
def test_unclosed_quote_is_emitted_in_bounded_chunks(spark, tmp_path, split_bytes):
    # Deliberately malformed: one quote is closed only after a thousand lines, and the other is never closed.
    unclosed = '2,"open\n' + "".join(f"{i},swallowed\n" for i in range(1000))
    write_files(
        tmp_path,
        {
            "late.csv": f'a,b\n1,x\n{unclosed}"\n3,y\n',
            "never.csv": f"a,b\n1,x\n{unclosed}",
        },
    )
    with override_split_size(spark, split_bytes):
        files_df = LandingZone(Folder(spark, tmp_path)).read(longest_record=400)
        records = csv_files.parse_typed_records(files_df, {"a": "int"}, {}).collect()
    valid_records = [(path, a) for path, a, overlong in records if overlong is None]
    assert_same_rows(
        valid_records, [("late.csv", 1), ("late.csv", 3), ("never.csv", 1)]
    )
    chunks = [overlong for _, _, overlong in records if overlong]
    assert max(map(len, chunks)) <= 800
    assert sorted("".join(chunks).splitlines()) == sorted(
        [*unclosed.splitlines() * 2, '"']
    )


def test_unpacking_prevents_path_traversal(spark, frame, tmp_path):
    paths = (
        "../up.csv",
        "/root.csv",
        "a//_b/.c.csv",
        "d:e+f%2E *.csv",
        ".csv.csv",
        "é/" * 60 + "long.csv",
    )
    landing = UnpackedLandingZone(Folder(spark, tmp_path / "landing")).add(
        frame(FILES_SCHEMA, [(path, path) for path in paths])
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    expected = [(path, f"{path}\n", False) for path in paths]
    assert_same_rows(landing.read(), expected)
    assert_same_rows(landing.read(col("file_path").contains("up")), expected[:1])
    assert landing.top_folders() == ["", "..", "a", "é"]


def test_unpacked_files_share_one_directory_per_task(spark, frame, tmp_path):
    contents = {
        f"drop{i}/a.csv": f"a\n{i}"
        for i in range(5 * spark.sparkContext.defaultParallelism)
    }
    landing = UnpackedLandingZone(Folder(spark, tmp_path)).add(
        frame(FILES_SCHEMA, list(contents.items()))
    )
    entries = list(tmp_path.rglob("*"))
    assert (
        sum(entry.is_file() for entry in entries)
        == len(contents)
        > sum(entry.is_dir() for entry in entries)
    )
    assert_same_rows(
        landing.read(), [(path, f"{text}\n", False) for path, text in contents.items()]
    )


def test_unpacking_is_consistent_across_file_systems(frame, folder, mount):
    paths = (
        "../up.csv",
        "part-1/at1=-x.7.txt.csv",
        "a//_b/.c.csv",
        "d:e+f%2E *.csv",
        "*" * 156 + ".csv",
        "é.csv",
    )
    archive_df = frame(
        FILES_SCHEMA,
        [
            *[(path, path) for path in paths],
            ("none/a.csv", None),
            ("empty/a.csv", ""),
            (None, "x"),
        ],
    )
    expected = [
        *[(path, f"{path}\n", False) for path in paths],
        ("none/a.csv", "", False),
        ("empty/a.csv", "", False),
    ]
    for target_dir in (folder, mount / "landing"):
        landing = UnpackedLandingZone(target_dir).add(archive_df)
        assert_same_rows(landing.read(), expected)
        assert landing.top_folders() == ["", "..", "a", "empty", "none", "part-1"]


def test_unpacking_is_idempotent_on_task_retry(spark, folder, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch({"name": ["a.csv"], "content": [b"x"]})
    prefix = (folder.make() / "part-0").location

    def yield_then_fail():
        yield batch
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        list(_write_files(prefix, yield_then_fail()))
    assert folder.names() == []
    for _ in range(2):
        list(_write_files(prefix, iter([batch])))
    assert_same_rows(UnpackedLandingZone(folder).read(), [("a.csv", "x\n", False)])


def test_split_prefetch_is_bounded():
    content = bytearray(csv_records.SMALL_FILE_BYTES)
    pending = iter([(i, content) for i in range(1100)])
    prefetched = csv_records._prefetch_splits(pending)
    assert next(prefetched)[0] == 0 and length_hint(pending) == 1100 - 512
    assert [i for i, _ in prefetched] == list(range(1, 1100))


def test_repeatable_materializes_only_nondeterministic_dataframes(spark, folder):
    stored_df = (
        folder.store(spark.range(10)).filter("id > 3").selectExpr("2 * id AS twice")
    )
    for df, is_materialized in (
        (stored_df, False),
        (stored_df.repartition(2), True),
        (stored_df.selectExpr("rand() AS x"), True),
    ):
        with repeatable(df) as stable_df:
            assert (
                stable_df.count() == 6
                and (set(stable_df.inputFiles()) != set(stored_df.inputFiles()))
                == is_materialized
            )


def test_import_csv_rejects_mismatched_header(frame, folder):
    csv_files.export_csv(
        frame("b string, a string, c string", [("1", "2", "3")]), folder, {}
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_files.import_csv(folder, COLUMN_TYPES, {}).collect()


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('lost')) AS id"
    )
    for write in (table.replace, lambda df: table.append(df, "more")):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_replace_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(Folder(spark, tmp_path))
    table.replace(spark.range(2))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert_same_rows(table.read().union(previous_df), [(0,), (1,), (10,), (11,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v000001",
        "v000002",
    ]


def test_table_expires_only_its_own_versions(spark, folder):
    Table(folder).replace(spark.range(1))
    table = Table(folder, own_versions_kept=1)
    for marker in ("first", "second"):
        table.replace(spark.range(2), marker)
    assert (
        folder.names() == ["v000001", "v000003"]
        and table.is_marked("second")
        and not table.is_marked("first")
    )


def test_append_and_upsert_are_idempotent(frame, folder):
    schema = "key string, value int, seen int"
    table = Table(folder, schema)
    table.start_empty()
    for _ in range(2):
        table.append(frame(schema, [("a", 1, 5), ("b", 2, 5)]), "first")
    assert table.read().count() == 2
    for _ in range(2):
        table.upsert(
            frame(schema, [("a", 9, 4), ("b", 0, 6), ("c", 3, 1)]),
            ["key"],
            newest_by=["seen"],
        )
    assert_same_rows(table.read(), [("a", 1, 5), ("b", 0, 6), ("c", 3, 1)])


def test_scratch_data_is_written_under_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        get_scratch_root(spark).path
        == (Folder(spark, checkpoint_dir) / "staymart").path
    )
    assert Path(Folder(spark, scratch_file).path).is_relative_to(
        get_scratch_root(spark).path
    )
