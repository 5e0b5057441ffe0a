"""Test schema inference on files with many similar records. The file contents are synthetic."""

from staymart.sources import csv_files
from tests.support.compare import assert_same_rows


def test_records_differing_only_in_digits_are_grouped_for_type_inference(
    spark, frame, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_field_kind = csv_files.field_kind
    spark.udf.register("judged", lambda field: call_count.add(1) or field)
    monkeypatch.setattr(
        csv_files, "field_kind", lambda field: original_field_kind(f"judged({field})")
    )
    similar_records = "".join(f'{i},"{i * 7}",{i}.5e{i % 9},NA\n' for i in range(1000))
    files = {
        "a.csv": f"q1,q22,3,\n{similar_records}-4,0.25,1.2.3\n1,2,3,4,5\n",
        "b.csv": "7\n7\n7\n",
        "c.csv": "x9",
        "d.csv": "",
    }
    chunks_df = frame(
        "file_path string, csv_text string, runaway boolean",
        [(*file, False) for file in files.items()],
    )
    assert_same_rows(
        csv_files.infer_schemas(chunks_df),
        [
            ("a.csv", 1, "q1", 1001, "bigint"),
            ("a.csv", 2, "q22", 1001, "double"),
            ("a.csv", 3, "3", 1001, "string"),
            ("a.csv", 4, "", 0, "empty"),
            ("b.csv", 1, "7", 2, "bigint"),
            ("c.csv", 1, "x9", 0, "empty"),
        ],
    )
    assert 0 < call_count.value < 100
