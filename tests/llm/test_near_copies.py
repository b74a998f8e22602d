"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starlode.llm import near_copies
from starlode.llm.lsh_forest import LSHForest
from starlode.llm.near_copies import drop_near_duplicates, jaccard_join
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose


def _apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def _make_near_duplicate_rows():
    chain_words = prose("chain", 400).split()
    return [
        *make_edge_case_rows(),
        *[
            (doc_id, _apply_random_edits(prose("crowd", 150), doc_id % 4, doc_id))
            for doc_id in range(100, 190)
        ],
        *[
            (doc_id, " ".join(chain_words[8 * doc_id : 8 * doc_id + 100]))
            for doc_id in range(20)
        ],
        *[(doc_id, prose(doc_id)) for doc_id in range(200, 260)],
        (30, prose("edge", 44)),
        (31, prose("edge", 54)),
        (32, prose("below", 43)),
        (33, prose("below", 54)),
        (34, "Three short words"),
        (35, "three SHORT\nwords"),
        (36, "three short"),
        (37, _apply_random_edits(prose("long", 40_000), 50, 0)),
    ]


def brute_force_clusters(rows):
    """Return (document ID, cluster ID, cluster size, neighbour count) for each row by comparing all pairs."""
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    adjacency = np.array(
        [
            [9 * len(a & b) >= 4 * (len(a) + len(b)) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    labels, previous_labels = np.arange(len(rows)), None
    while not np.array_equal(labels, previous_labels):
        previous_labels, labels = labels, np.where(adjacency, labels, len(rows)).min(
            axis=1
        )
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        for label in labels
    ]
    cluster_ids = [min(set(members) - {None}, default=None) for members in member_ids]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            cluster_ids,
            map(len, member_ids),
            (adjacency.sum(axis=1) - 1).tolist(),
        )
    )


@pytest.mark.parametrize("block_size", [256, 8, 3])
def test_clusters_and_neighbour_counts_match_brute_force(spark, block_size):
    assert collect_row_counts(
        jaccard_join(
            documents(spark, _make_near_duplicate_rows()), block_size=block_size
        ),
        "*",
    ) == Counter(brute_force_clusters(_make_near_duplicate_rows()))


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rows_compared = spark.sparkContext.accumulator(0)
    original_link_tile = near_copies._link_tile

    def link_tile_spy(tile, forest):
        rows_compared.add(len(tile))
        return original_link_tile(tile, forest)

    monkeypatch.setattr(near_copies, "_link_tile", link_tile_spy)
    rows = [
        (doc_id, f"{prose('template', 100)} page{doc_id}") for doc_id in range(3_000)
    ] + [(-1, prose("template", 85))]
    clusters_df = jaccard_join(documents(spark, rows), block_size=50)
    assert collect_row_counts(clusters_df, "class_id", "class_size", "n_links") == {
        (-1, 3_001, 3_000): 3_001
    }
    assert rows_compared.value < 2 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (2, prose(0, 100)), (1, prose(0, 95))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 900, 903, 904, 905, 905, None]
    )


@pytest.mark.parametrize(("recall", "levels"), [(0.5, 1), (0.9, 3), (0.995, 6)])
def test_shortens_prefixes_to_reach_target_recall_at_threshold(recall, levels):
    forest = LSHForest(recall=recall, trees=8)
    text_arrays = [
        pa.array([prose(seed, n_words) for seed in range(1_000)])
        for n_words in (84, 104)
    ]
    is_candidate = forest.candidates(
        *(forest.labels(forest.shingle_sets(texts)) for texts in text_arrays)
    )
    assert len(forest.shifts()) == levels
    assert is_candidate.diagonal().mean() == pytest.approx(
        forest.recall_at(9 - levels), abs=0.04
    )
    assert is_candidate.sum() - is_candidate.trace() < 20


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="enough trees"):
        LSHForest(threshold=0.1, trees=4)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
