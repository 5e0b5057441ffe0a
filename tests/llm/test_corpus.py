"""Tests that excluding documents by id removes exactly the rejected ids, with and without broadcast joins."""

import pytest

from staymart.llm.corpus import exclude_doc_ids
from staymart.sources.tables import read_table
from tests.llm.corpora import COLLIDING_COLUMN_NAMES
from tests.support.compare import assert_same_rows, get_physical_plan

# Ids on both sides of the bitmap's word boundaries and at the limits of int64.
IDS = [None, -(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 2**40, 2**62, 2**63 - 1]
DOCS = [(doc_id, "text") for doc_id in [*IDS, *[None] * 40, *[63] * 40]]


@pytest.mark.parametrize("rejected", [IDS[::2] * 2, [*IDS[1::2], 99], []])
@pytest.mark.parametrize("broadcast", [True, False])
def test_excludes_only_rejected_ids(request, documents, frame, rejected, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    filtered_df = exclude_doc_ids(
        documents(DOCS), frame("doc_id bigint", [(doc_id,) for doc_id in rejected])
    )
    assert_same_rows(
        filtered_df,
        [(*doc, *COLLIDING_COLUMN_NAMES) for doc in DOCS if doc[0] not in rejected],
    )


def test_texts_are_scanned_once_and_not_shuffled(spark, small_folder):
    plan = get_physical_plan(
        exclude_doc_ids(
            read_table(spark, str(small_folder), "documents"),
            spark.range(50).toDF("doc_id"),
        )
    )
    assert "Union" not in plan and "hashpartitioning" not in plan
