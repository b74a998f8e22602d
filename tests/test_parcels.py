"""Tests for pack/unpack round trips and serialized size. All text is synthetic."""

import numpy as np
import pyarrow as pa

from starlode.operators.parcels import pack, unpack


def test_round_trip_preserves_records_and_groups_by_address():
    addresses = np.array([7, 2, 7, 2, 5])
    values = np.array([0.1, -3.0, 2.0**52 + 1, 0.0, 1e-300])
    packed = pack(addresses, [values], pa.array(["很好 soup", "a\nb", "", "café", ""]))
    (numbers,), texts = unpack(packed, 1)
    assert packed["address"].to_pylist() == [2, 5, 7]
    assert numbers.tolist() == values[[1, 3, 4, 0, 2]].tolist()
    assert texts.to_pylist() == ["a\nb", "café", "", "很好 soup", ""]


def test_round_trip_handles_empty_input():
    numbers, texts = unpack(
        pack(np.zeros(0), [np.zeros(0)], pa.array([], pa.string())), 1
    )
    assert (numbers.shape, len(texts)) == ((1, 0), 0)


def test_packed_terms_and_counts_are_smaller_than_raw_text():
    numbers = np.arange(20_000)
    terms = pa.array(
        [f"good soup {number % 150} warm bread {number // 150}" for number in numbers]
    )
    packed = pack(numbers % 4, [numbers, numbers % 3], terms)
    assert len(packed) == 4 and packed.nbytes < terms.nbytes / 3
