"""Test that sequence packing preserves all tokens and that the linear program outperforms best-fit decreasing."""

import math
from collections import Counter

import numpy as np
import pytest

from starlode.llm.jobs import PACKING_TOKENIZER
from starlode.llm.packing import assemble_sequences, pack, tokenize_into_pieces
from starlode.llm.packing_plan import plan_sequences
from starlode.session import materialize, create_small_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    prose,
    encode_with_eos,
)


def _count_planned_sequences(histogram, capacity):
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= capacity
        packed_counts.update(
            {
                length: count * occurrences
                for length, occurrences in Counter(pattern).items()
            }
        )
    assert packed_counts == Counter(histogram)
    return plan.total()


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert _count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


@pytest.mark.parametrize(
    ("shortest", "longest", "slack"),
    [(1, 2048, 0.005), (400, 900, 0.01), (1, 30, 0.001)],
)
def test_sequence_count_is_close_to_lower_bound(shortest, longest, slack):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 100_000)
    assert _count_planned_sequences(Counter(lengths.tolist()), 2048) <= math.ceil(
        lengths.sum() / 2048
    ) * (1 + slack)


def test_planning_scales_to_large_counts():
    assert (
        _count_planned_sequences({2048: 10**11, 1500: 10**10, 548: 10**10}, 2048)
        == 11 * 10**10
    )


def test_sequences_contain_all_pieces_without_gaps(spark):
    rows = make_edge_case_rows() + [(i, prose(i, i)) for i in range(120)]
    packed_df = materialize(
        pack(
            tokenize_into_pieces(
                documents(spark, rows), PACKING_TOKENIZER, capacity=128
            ),
            capacity=128,
        )
    )

    expected = Counter(
        (
            doc_id,
            start // 128,
            start,
            np.array(ids[start : start + 128], "<u4").tobytes(),
        )
        for doc_id, text in rows
        for ids in [encode_with_eos(PACKING_TOKENIZER, text)]
        for start in range(0, len(ids), 128)
    )
    assert collect_row_counts(packed_df, "doc_id", "piece", "start", "ids") == expected
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        for p in pieces
    )
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert max(map(len, sequences.values())) <= 4 * 128
    assert len(sequences) <= sum(p.length for p in pieces) / 128 + 5


def test_handles_equal_lengths_and_column_name_collisions(spark):
    pieces_df = create_small_dataframe(
        spark,
        [(4, "a", "b", "c")] * 9,
        "length int, offset string, rank string, lot string",
    )
    packed_df = pack(pieces_df, capacity=12)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert set(collect_row_counts(packed_df, "sequence_id", "offset", "rank")) == {
        (s, o, "b") for s in range(3) for o in (0, 4, 8)
    }


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_null_or_out_of_range_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 12"):
        pack(
            create_small_dataframe(spark, [(length,), (3,)], "length int"), capacity=12
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(tokenize_into_pieces(documents(spark, []), PACKING_TOKENIZER)).collect()
        == []
    )
