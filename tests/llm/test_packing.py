"""Sequence packing preserves every token id, and the packing plan minimizes unused capacity per sequence."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from maskline.llm import queries
from maskline.llm.packing import assemble_sequences, pack_documents, plan_sequences
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents,
    generate_text,
    records,
    drop_null_ids,
)


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_is_best_fit_containing_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for count in range(len(others) + 1)
                for subset in combinations(others, count)
            )
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_plan_size_is_bounded_for_large_piece_counts():
    length_counts = {length: 10**9 + length**3 for length in range(1, 257)}
    assert len(list(plan_sequences(length_counts, 256))) < 3 * 256


def test_sequences_contain_every_token_exactly_once(
    spark, as_on_a_cluster, vocabulary, ids_of
):
    rows = [
        *((n, generate_text(n, n % 70)) for n in range(300)),
        *((n, "a common copy") for n in range(300, 900)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(documents(spark, rows), vocabulary, capacity=100)
    pieces = records(packed_df)
    sequences = records(assemble_sequences(packed_df))
    assert max(sequence_lengths(pieces)) == 100

    def get_token_ids(piece: dict) -> list[int]:
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        return ids[piece["offset"] :][: piece["length"]].tolist()

    tokenized = [(doc_id, ids_of(text)) for doc_id, text in drop_null_ids(rows)]
    expected = [
        (i, start, len(ids), ids[start : start + 100])
        for i, ids in tokenized
        for start in range(0, len(ids), 100)
    ]
    assert sorted(
        (p["doc_id"], p["start"], p["doc_tokens"], get_token_ids(p)) for p in pieces
    ) == sorted(expected)


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    docs = documents(spark, [(n, generate_text(n % 9, 5)) for n in range(60)])
    assert collect_sorted_rows(
        pack_documents(docs, vocabulary, 32)
    ) == collect_sorted_rows(pack_documents(docs.coalesce(1), vocabulary, 32))


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        collect_sorted_rows(
            assemble_sequences(pack_documents(documents(spark, []), vocabulary))
        )
        == []
    )


def test_query_wastes_under_one_percent_of_capacity(spark, ids_of, medium_dir):
    pieces = records(queries.packed_pieces(spark, medium_dir))
    ids = {
        i: np.array(ids_of(text), "<u4")
        for i, text in read_column_by_id(medium_dir, "documents", "text").items()
    }
    assert all(
        zlib.crc32(ids[p["doc_id"]][p["start"] :][: p["length"]]) == p["ids_crc32"]
        for p in pieces
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(map(len, ids.values())) == sum(
        lengths
    ) > 0.99 * 1024 * len(lengths)
