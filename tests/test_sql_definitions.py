"""Check that every job with a SQL definition returns exactly the result of that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staymart import definitions
from staymart.catalog import JOBS
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def answers(dataset, request):
    """Yield a future with the actual and expected results for each selected job.

    Small jobs spend most of their time waiting for Spark, so several run concurrently.
    """

    def collect_results(name: str) -> list[tuple[list[str], list]]:
        result_df = dataset.run(JOBS[name])
        expected = dataset.defined(name)
        return [
            (result_df.columns, result_df.collect()),
            (expected.columns, expected.fetchall()),
        ]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(collect_results, name)
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", [name for name in JOBS if name in definitions.names()])
def test_job_matches_sql_definition(answers, name):
    (columns, rows), (expected_columns, expected_rows) = answers[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
