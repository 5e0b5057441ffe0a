"""Tests that each pipeline stage applies its filter and that clean documents are packed into sequences intact."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    ids_of,
    pack_token_ids,
    generate_text,
    table,
    write_tables,
)
from tests.support.compare import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


def write_input_tables(
    folder, docs: list, positive_ids: range, benchmark_items: list
) -> str:
    labels = table(
        "doc_id:int64 quality:int32", [(doc_id, 1) for doc_id in positive_ids]
    )
    return write_tables(
        folder,
        docs,
        labels=labels,
        benchmark=table("item_id:int64 text:string", benchmark_items),
    )


def test_pipeline_drops_low_quality_duplicate_and_contaminated_docs(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 100 + 7 * doc_id) for doc_id in range(10, 200)
    }
    # Synthetic rejects: all-caps text, a lower-id exact duplicate, a higher-id near-duplicate and a benchmark quote.
    bad_docs = {
        doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
        for doc_id in range(300, 330)
    }
    bad_docs |= {
        1: clean_docs[50],
        400: clean_docs[199].replace(" ", "  ", 3),
        401: f"{generate_text(401, 200)} {generate_text(7, 15)}",
    }
    input_dir = write_input_tables(
        tmp_path,
        [*(clean_docs | bad_docs).items()],
        range(10, 200),
        [(1, generate_text(7, 15))],
    )

    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, input_dir).collect()):
        tokens_by_doc[row.doc_id] = tokens_by_doc.get(row.doc_id, b"") + row.ids
    assert sorted(tokens_by_doc) == sorted(clean_docs)
    assert tokens_by_doc == {
        doc_id: pack_token_ids(ids_of(text, 0)) for doc_id, text in clean_docs.items()
    }


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        ("quality_classifier", {4, 5, 6, 7, -8, 2**40, 9}),
        ("simhash_near_dedup", {1, 4, 5, 6, -8, 2**40, 9}),
        ("benchmark_decontamination", {1, 2, 3, 4, 5, 6, -8, 2**40, 9}),
    ],
)
def test_filter_applies_to_all_rows_with_same_doc_id(
    spark, documents, tmp_path, stage, kept_ids
):
    input_dir = write_input_tables(
        tmp_path,
        [],
        range(0),
        [(1, generate_text(4, 40)), (None, generate_text(5, 30)), (2, None)],
    )
    filtered_df = STAGES[stage](spark, documents(EDGE_CASE_DOCS), input_dir)
    assert filtered_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert_same_rows(
        filtered_df,
        [
            (*doc, *COLLIDING_COLUMN_NAMES)
            for doc in EDGE_CASE_DOCS
            if doc[0] in kept_ids
        ],
    )


def test_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, folder, monkeypatch
):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail")
        return (
            docs.filter("assert_true(doc_id < 0) IS NULL")
            if calls.count("fail") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("dropped", drop_first), ("result", fail_once)]
    )
    input_dir = write_input_tables(tmp_path, [(1, "a"), (2, "b")], range(0), [])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, folder.path)
    assert_same_rows(corpus_pipeline.run(spark, input_dir, folder.path), [(2, "b")])
    assert calls == ["drop", "fail", "fail"]

    write_tables(tmp_path, [(3, "a new delivery")])
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, folder.path), [(3, "a new delivery")]
    )
    assert folder.names() == ["v000001", "v000002"]


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], range(0), []))
    assert result.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result.columns
    )
