"""Tests that packing preserves all tokens, respects sequence capacity and is as efficient as best-fit decreasing."""

import zlib
from collections import defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import jobs
from staymart.llm.encoding import Encoder
from staymart.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    bin_pack,
)
from tests.llm.corpora import EDGE_CASE_DOCS, ids_of, pack_token_ids, generate_text
from tests.support.compare import assert_same_rows


def chunk_documents(docs: list, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        token_ids = ids_of(text, 0)
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    pack_token_ids(token_ids[start:end]),
                )
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return bin_loads


def sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Return each sequence's length from (sequence, offset, length) tuples, asserting no gap, overlap or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


def test_bin_pack_places_large_pieces_before_small_ones():
    assert bin_pack([9, 7, 6, 5, 5, 3, 1], capacity=12) == (
        [0, 1, 2, 1, 2, 0, 2],
        [0, 0, 0, 7, 6, 9, 11],
    )


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None)
def test_bin_pack_matches_best_fit_decreasing(lengths):
    lengths = sorted(lengths, reverse=True)
    packed_lengths = sequence_lengths(list(zip(*bin_pack(lengths, 30), lengths)), 30)
    assert sorted(packed_lengths) == sorted(best_fit_decreasing(lengths, 30))


def test_job_matches_reference(spark, small_folder, small_docs):
    rows = jobs.packed_pieces(spark, str(small_folder)).collect()
    expected = chunk_documents(small_docs, 2048)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    packed_lengths = sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert len(packed_lengths) == len(
        best_fit_decreasing([piece[3] for piece in expected], 2048)
    )


def test_edge_cases_across_multiple_pools(documents):
    docs = (
        EDGE_CASE_DOCS
        + [(doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(100, 700)]
        + [(10, " a" * 255)]
    )
    result = pack_pieces(
        split_into_pieces(documents(docs), Encoder(0, id_bytes=4), 256),
        256,
        pool_pieces=200,
    )
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], chunk_documents(docs, 256))
    packed_lengths = sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows if row.length < 256],
        256,
    )
    assert sum(packed_lengths) > 0.95 * 256 * len(packed_lengths)

    sequences = {row.sequence_id: row for row in assemble_sequences(result).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_table(documents):
    assert (
        pack_pieces(split_into_pieces(documents([]), Encoder(0), 8), 8).collect() == []
    )
