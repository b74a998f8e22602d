"""Term data must serialize compactly once the term strings have been shuffled. The test data is synthetic."""

import numpy as np

from starlode.operators.corpus import Corpus
from starlode.operators.parcels import pack, unpack
from starlode.session import create_small_dataframe


def test_sparse_values_are_packed_compactly():
    rng = np.random.default_rng(0)
    values = rng.uniform(size=4_000) * (rng.uniform(size=4_000) < 0.3)
    packed = pack(np.arange(len(values)) // 1_000, [values, np.zeros(len(values))])
    assert unpack(packed, 2)[0].tolist() == [values.tolist(), [0] * len(values)]
    assert packed.nbytes < 9 * np.count_nonzero(values)


def test_all_zero_values_round_trip():
    assert unpack(pack(np.zeros(3), [np.zeros(3)]), 1)[0].tolist() == [[0, 0, 0]]


def test_empty_documents_have_zero_similarity_to_all_classes(spark):
    documents_df = create_small_dataframe(
        spark,
        [("a", 1, []), ("b", None, [])],
        "id string, label int, tokens array<string>",
    )
    assert sorted(Corpus(documents_df, [1, 2]).similarities().collect()) == [
        ("a", 1, 0, 0),
        ("b", None, 0, 0),
    ]
