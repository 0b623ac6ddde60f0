import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import jobs
from brackish.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_pieces,
)
from tests.brute_force import group_by_key
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm import helpers


def pieces_of(documents, max_length):
    for doc_id, text in documents:
        ids = [*helpers.json_token_ids(text), 0]
        stops = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, helpers.packed_ids(
                ids[start:stop]
            )


def count_valid_sequences(placements, capacity):
    """Count sequences in (sequence, offset, length) rows, asserting no gaps or exceeded limits."""
    sequences = group_by_key(placements, 1).values()
    for pieces in sequences:
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return len(sequences)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 10)),
    st.integers(10, 30),
    st.integers(1, 6),
    st.integers(100, 300),
)
def test_best_fit_respects_capacity_limits(lengths, tokens, documents, attention):
    capacity = SequenceCapacity(tokens, documents, attention)
    count_valid_sequences(
        zip(*best_fit(np.array(lengths, int), capacity), lengths), capacity
    )


def test_weights_determine_best_fit_sequence():
    def get_last_sequence_id(weights):
        return best_fit(np.array([8, 3, 3, 1]), SequenceCapacity(10, 3, 100, weights))[
            0
        ][-1]

    assert get_last_sequence_id((1, 0, 0)) == 0
    assert get_last_sequence_id((0, 1, 0)) == 1


def test_best_fit_breaks_ties_by_earliest_sequence():
    assert best_fit(np.array([6, 6, 4, 4]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
        1,
    ]


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="1 to 7 tokens"):
        best_fit(np.array([8]), SequenceCapacity(10, 5, 50))


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    capacity = SequenceCapacity(1000, 4, 800**2)
    pieces = chunk_documents(
        helpers.make_edge_case_documents(spark), helpers.json_vocabulary(), capacity
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS key", "2 AS offset"), capacity, pool_size=80
    )
    expected = list(pieces_of(helpers.EDGE_CASE_DOCUMENTS, 800))
    assert_rows(packed.select(*pieces.columns, "key"), [(*row, 1) for row in expected])
    count_valid_sequences(
        collect_rows(packed.select("sequence_id", "offset", "length")), capacity
    )

    unpacked = [
        (doc_id, ids[4 * (stop - length) : 4 * stop])
        for _, ids, doc_ids, lengths in collect_rows(assemble_sequences(packed))
        for doc_id, length, stop in zip(doc_ids, lengths, accumulate(lengths))
    ]
    assert_rows(unpacked, [(row[0], row[-1]) for row in expected])


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    pieces = list(
        pieces_of(
            helpers.read_table_rows(sample_data, "documents", "doc_id", "text"), 2048
        )
    )
    packed = collect_rows(jobs.packed_sequences(spark, sample_data))
    assert_rows(
        [row[:5] for row in packed], [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    count = count_valid_sequences(
        [(*row[5:], row[3]) for row in packed], SequenceCapacity()
    )
    assert count <= 1.005 * sum(row[3] for row in pieces) / 2048


def test_placements_match_reference_best_fit(spark):
    capacity = SequenceCapacity(
        tokens=128, documents=4, attention=4096, weights=(1, 0.5, 0.25)
    )
    lengths = np.random.default_rng(2).integers(1, 65, 400).tolist()
    pieces = make_df(spark, "doc_id bigint, length bigint", enumerate(lengths))
    pieces = pieces.selectExpr("*", "0 AS piece", "xxhash64(doc_id, 0) AS lot")

    def compute_slack(sequence):
        used = sum(sequence), len(sequence), sum(length**2 for length in sequence)
        return [1 - amount / limit for amount, limit in zip(used, (128, 4, 4096))]

    sequences, expected = [], []
    for doc_id, length, *_ in sorted(
        collect_rows(pieces), key=lambda row: (-row[1], row[3])
    ):
        slack = [compute_slack([*sequence, length]) for sequence in sequences]
        costs = {
            n: np.square(x) @ capacity.weights
            for n, x in enumerate(slack)
            if min(x) >= 0
        }
        best = min(costs, key=costs.get, default=len(sequences))
        sequences += [[]] * (not costs)
        expected.append((doc_id, best, sum(sequences[best])))
        sequences[best].append(length)
    packed = pack_pieces(pieces, capacity)
    assert_rows(packed.select("doc_id", "sequence_id", "offset"), expected)
