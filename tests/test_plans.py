"""Check the query plan properties that determine how jobs scale to large inputs."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from staymart.catalog import JOBS
from staymart.operators import areas, least_squares
from staymart.session import with_settings
from staymart.sources import csv_records, html_tables
from tests.support.compare import get_physical_plan

# HotSpot does not JIT-compile methods above this size, which makes a stage about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def test_price_report_uses_single_scan_and_partial_aggregation(sample):
    plan = get_physical_plan(sample.run(JOBS["price_by_city_day_type"]))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "Join" not in plan and "Python" not in plan


def test_predicate_pushdown_and_column_pruning(sample):
    assert "EqualTo(country,Veldrovia)" in get_physical_plan(
        sample.run(JOBS["listings_of_country"])
    )
    assert "ReadSchema: struct<city:string>" in get_physical_plan(
        sample.run(JOBS["top_cities"])
    )


@pytest.mark.parametrize(
    "name", ["enrich_listings", "backfill_proxy_countries", "recode_enclaves"]
)
def test_lookup_joins_do_not_shuffle_listings(sample, name):
    plan_lines = get_physical_plan(sample.run(JOBS[name])).splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "FileScan" in line)
    assert "_listings" in plan_lines[scan_index] and not any(
        "Exchange" in line for line in plan_lines[:scan_index]
    )


def test_exact_medians_scan_listings_once(sample):
    bands_df = sample.run(JOBS["price_by_distance_band"])
    bands_df.collect()
    assert (
        get_physical_plan(bands_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_best_value_listings_apply_window_group_limit_before_first_shuffle(sample):
    plan = get_physical_plan(sample.run(JOBS["best_value_listings"]))
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(
    "name",
    [
        "distance_price_correlation",
        "pair_weekday_weekend",
        "best_value_listings",
        "city_price_regression",
    ],
)
def test_codegen_stays_within_jit_method_size_limit(spark, sample, capsys, name):
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sample.run(JOBS[name]).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_COMPILED_METHOD_BYTES
    )


def test_executor_functions_unpickle_without_importing_package(tmp_path):
    udfs = [
        csv_records._summarize_splits,
        csv_records._resolve_split_boundaries,
        csv_records._emit_chunks,
        html_tables._parse_pages,
    ]
    udfs += [
        areas._merge_areas,
        least_squares._solve_slopes,
        least_squares._partial_normal_equations,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'staymart' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(udfs),
        cwd=tmp_path,
        check=True,
    )
