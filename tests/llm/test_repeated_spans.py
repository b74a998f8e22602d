"""Test suffix sorting against a naive sort and span removal against brute-force sliding window counts."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlode.llm import repeated_spans
from starlode.llm.disk_queue import Workspace
from starlode.llm.induced_sort import sorted_suffixes
from starlode.llm.repeated_spans import (
    remove_spans,
    drop_repeated_spans,
    find_repeated_spans,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=60),
    st.integers(1, 5),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, pattern, n_repeats, page_size
):
    text = [*pattern * n_repeats, 0]
    workspace = Workspace(
        str(tmp_path_factory.getbasetemp()) if n_repeats % 2 else None, page_size
    )
    positions, lcp = map(
        np.concatenate, zip(*sorted_suffixes(np.array(text, np.uint16), 4, workspace))
    )
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in positions] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_peak_memory(size):
        workspace = Workspace(str(tmp_path), page=1 << 13)
        text = workspace.zeros(size, np.uint16)
        text[:-1] = np.random.default_rng(0).integers(1, 5, size - 1)
        tracemalloc.start()
        assert (
            sum(len(positions) for positions, _ in sorted_suffixes(text, 5, workspace))
            == size
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(400_000) < 2 * measure_peak_memory(40_000)


def _expected_dedup_results(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + min_length]
        for _, data in encoded_docs
        for start in range(len(data) - min_length + 1)
    )
    results = Counter()
    for doc_id, data in encoded_docs:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                is_removed[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        results[
            doc_id,
            tuple(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
        ] += 1
    return results


def _collect_dedup_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in df.collect()
    )


def test_removes_only_repeated_spans_of_at_least_400_bytes(spark):
    passage = prose("passage", 200)
    at_threshold = prose(1, 200).replace("é", "")[:400]
    below_threshold = prose(2, 200)[:300]
    rows = [
        (doc_id, f"{prose(doc_id)} {passage[doc_id:]} {prose(-doc_id)}")
        for doc_id in range(10, 40)
    ]
    rows += make_edge_case_rows() + [
        (1, f"<{at_threshold}>"),
        (2, at_threshold),
        (3, f"[{at_threshold[:399]}]"),
        (4, "z" * 401),
        (5, "y" * 400),
    ]
    rows += [
        (6, "la " * 5_000),
        (7, below_threshold[:150]),
        (8, below_threshold[150:]),
        (9, f"{below_threshold} {below_threshold}"),
    ]
    rows += [
        (doc_id, "".join(f"{word} " * doc_id for word in prose(doc_id % 4, 6).split()))
        for doc_id in range(41, 110, 3)
    ]
    assert _collect_dedup_results(
        drop_repeated_spans(documents(spark, rows))
    ) == _expected_dedup_results(rows, 400)


@pytest.mark.parametrize("min_length", [9, 40])
def test_splits_skewed_groups_and_spills_queues_to_disk(
    spark, tmp_path, monkeypatch, min_length
):
    monkeypatch.setattr(repeated_spans, "_WINDOWS_PER_PART", 50)
    rng = random.Random(min_length)

    def make_random_text():
        return "".join(rng.choices("abé\0", k=rng.randrange(40)))

    rows = [
        (
            doc_id,
            make_random_text()
            + "a passage that a third of them share" * (doc_id % 3 == 0)
            + make_random_text(),
        )
        for doc_id in range(240)
    ]
    docs_df = documents(spark, rows)
    spans_df = find_repeated_spans(
        docs_df,
        min_length=min_length,
        shard_bytes=4_096,
        space=Workspace(str(tmp_path), 64),
    )
    assert _collect_dedup_results(
        remove_spans(docs_df, spans_df)
    ) == _expected_dedup_results(rows, min_length)
    assert not list(tmp_path.iterdir())


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_spans(documents(spark, [])).collect() == []
