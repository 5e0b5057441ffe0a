"""Tests for the corpus jobs' CLI entry point and the serialization of their executor-side code."""

import runpy
import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq
from pyspark import cloudpickle

from staymart import cli
from staymart.llm import (
    decontamination,
    hamming,
    licenses,
    packing,
    suffix_dedup,
    token_counts,
    token_store,
)
from staymart.llm.encoding import Encoder


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    (tmp_path / "tokens").mkdir()
    np.array([5, 6, 2, 7, 2], "<u2").tofile(tmp_path / "tokens" / "a.bin")
    args = [
        "flat_token_counts",
        str(tmp_path / "tokens"),
        "--end-id",
        "2",
        "--save-in",
        str(tmp_path),
    ]
    monkeypatch.setattr(sys, "argv", ["staymart.llm", *args])
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    runpy.run_module("staymart.llm", run_name="__main__")
    assert pq.read_table(tmp_path / "flat_token_counts" / "v000001")[
        "n_tokens"
    ].to_pylist() == [2, 1]


def test_executor_code_unpickles_without_importing_package(tmp_path):
    executor_objects = [
        Encoder(0),
        hamming._find_bucket_edges,
        packing._pack_pool,
        token_counts._search_blocks,
    ]
    executor_objects += [
        decontamination._build_postings,
        decontamination._search_segment,
        licenses._scan_batches,
        licenses.RULES,
    ]
    executor_objects += [
        suffix_dedup._emit_candidate_segments,
        suffix_dedup._apply_removals,
        token_store._build_shards,
    ]
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'staymart' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )
