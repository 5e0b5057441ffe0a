"""Tests that CSV lines are reassembled into file chunks efficiently. All lines are synthetic."""

from unittest.mock import Mock

import pyarrow as pa

from staymart.sources import csv_records


def make_line_batches(files: dict[str, bytes], batch_size: int) -> list[pa.RecordBatch]:
    """Build the Arrow batches of lines that a task receives when each file is a single split."""
    lines = [
        csv_records._Split(path, 0, True, False, True)._asdict() | {"line": line}
        for path, text in files.items()
        for line in text.splitlines()
    ]
    return pa.Table.from_pylist(lines).to_batches(batch_size)


def collect_pieces(batches: list[pa.RecordBatch]) -> list[tuple[str, bytes]]:
    chunks = pa.Table.from_batches(
        csv_records._emit_chunks(csv_records.MAX_RECORD_BYTES, batches)
    )
    return [
        (chunk["path"], chunk["header"] + chunk["text"]) for chunk in chunks.to_pylist()
    ]


def test_lines_are_concatenated_in_one_call_per_batch(monkeypatch):
    join_spy = Mock(wraps=csv_records.pc.binary_join)
    monkeypatch.setattr(csv_records.pc, "binary_join", join_spy)
    files = {f"{idx}.csv": b"a,b\n" + b"%d,x\n" % idx * (idx % 4) for idx in range(401)}
    batches = make_line_batches(files, 125)
    assert collect_pieces(batches) == list(files.items())
    assert join_spy.call_count == len(batches)


def test_record_regex_skips_lines_before_first_quote(monkeypatch):
    regex_spy = Mock(wraps=csv_records._RECORDS)
    monkeypatch.setattr(csv_records, "_RECORDS", regex_spy)
    unquoted_csv = b"a,b\n" + b"1,2\n" * 500
    files = {"plain.csv": unquoted_csv, "quoted.csv": unquoted_csv + b'3,"x\ny"\n4,5\n'}
    assert collect_pieces(make_line_batches(files, 300)) == list(files.items())
    assert [call.args[1] for call in regex_spy.match.call_args_list] == [
        len(unquoted_csv)
    ] * 2
