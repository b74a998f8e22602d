"""Exact-size random samples that do not depend on row order or partitioning."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import exact_ratio, quoted

SEED = 42
LABELS = (0, 1)

_BITS_PER_PASS = 10
_MAX_SORTED_TICKETS = 20_000


def ticket(key: str, seed: int) -> Column:
    """Return a seeded hash of the key that orders rows randomly. It is deterministic across task retries."""
    return F.expr(f"xxhash64({seed:d}L, {quoted(key)})")


def lot(key: str, seed: int) -> Column:
    """Return a uniform value between 0 and 1 for subsampling, independent of the ``ticket`` hash."""
    return ticket(key, ~seed) / 2.0**64 + 0.5


class _HashBucket(NamedTuple):
    """The rows of one stratum whose hashes, shifted right by ``shift`` bits, equal ``prefix``."""

    stratum: Hashable
    shift: int
    prefix: int
    rows: int
    rank: int

    def condition(self) -> Column:
        return F.expr(f"shiftright(ticket, {self.shift}) = {self.prefix}") & (
            F.col("stratum") == self.stratum
        )


class StratifiedSampler:
    """Builds predicates that select the first n rows of each stratum in a seeded random order.

    The dataset is never sorted or shuffled. A histogram of the hashes' leading bits locates the small bucket
    that contains the n-th row, and that row's hash becomes a cutoff that any task can filter on. The key
    must be unique, and the stratum column must be low-cardinality and non-null.
    """

    def __init__(
        self, df: DataFrame, key: str, seed: int = SEED, stratum_col: str | None = None
    ):
        self._key = F.col(key)
        self._ticket = ticket(key, seed)
        self._stratum = F.col(stratum_col) if stratum_col else F.lit(0)
        self._tickets = df.select(
            self._stratum.alias("stratum"),
            self._ticket.alias("ticket"),
            self._key.alias("key"),
        )
        self._histogram = self._count(self._tickets, 64 - _BITS_PER_PASS)
        self.sizes: Counter = Counter()
        for stratum, _, num_rows in self._histogram:
            self.sizes[stratum] += num_rows

    def first(self, *quotas: Mapping[Hashable, int]) -> list[Column]:
        """Return one predicate per quota, selecting exactly the requested number of rows from each stratum."""
        buckets = {
            (stratum, count): self._slice_holding(stratum, count - 1)
            for quota in quotas
            for stratum, count in quota.items()
            if 0 < count < self.sizes[stratum]
        }
        cutoffs = dict(zip(buckets, self._rows_at(list(buckets.values()))))

        def is_sampled(stratum: Hashable, count: int) -> Column:
            if (stratum, count) not in cutoffs:
                return F.lit(count > 0)
            cutoff_hash, cutoff_key = cutoffs[stratum, count]
            return (self._ticket < cutoff_hash) | (
                (self._ticket == cutoff_hash) & (self._key <= cutoff_key)
            )

        return [
            reduce(
                or_,
                (
                    (self._stratum == s) & is_sampled(s, count)
                    for s, count in quota.items()
                ),
                F.lit(False),
            )
            for quota in quotas
        ]

    @staticmethod
    def _count(hashes_df: DataFrame, shift: int) -> list[tuple]:
        return sorted(
            hashes_df.groupBy("stratum", F.shiftright("ticket", shift))
            .count()
            .collect()
        )

    def _slice_holding(self, stratum: Hashable, rank: int) -> _HashBucket:
        shift = 64 - _BITS_PER_PASS
        histogram = [row for row in self._histogram if row[0] == stratum]
        while True:
            for _, prefix, num_rows in histogram:
                if rank < num_rows:
                    break
                rank -= num_rows
            bucket = _HashBucket(stratum, shift, prefix, num_rows, rank)
            if num_rows <= _MAX_SORTED_TICKETS:
                return bucket
            if shift == 0:
                raise ValueError("Sampling needs a unique key.")
            shift = max(shift - _BITS_PER_PASS, 0)
            histogram = self._count(self._tickets.filter(bucket.condition()), shift)

    def _rows_at(self, buckets: Sequence[_HashBucket]) -> list[tuple]:
        if not buckets:
            return []
        rows = sorted(
            self._tickets.filter(
                reduce(or_, (b.condition() for b in buckets))
            ).collect()
        )
        return [
            [
                row[1:]
                for row in rows
                if row.stratum == b.stratum and row.ticket >> b.shift == b.prefix
            ][b.rank]
            for b in buckets
        ]


def fixed_size_sample(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Flag ``size`` random rows (or all, if there are fewer) as ``kept``, and add the actual ``sample_size``."""
    sampler = StratifiedSampler(df, key, seed)
    size = min(size, sampler.sizes.total())
    (is_sampled,) = sampler.first(dict.fromkeys(sampler.sizes, size))
    return df.withColumns(
        {"sample_size": F.lit(size).cast("bigint"), "kept": is_sampled}
    )


def balanced_sample(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add the minority class size as ``class_quota``, and flag that many random rows of each label as ``kept``."""
    sampler = StratifiedSampler(df, key, seed, "label")
    quota = min(sampler.sizes[label] for label in LABELS)
    (is_sampled,) = sampler.first(dict.fromkeys(LABELS, quota))
    return df.withColumns(
        {"class_quota": F.lit(quota).cast("bigint"), "kept": is_sampled}
    )


class Split(NamedTuple):
    """Rows with a ``split`` of 'train', 'test' or 'unused', and row counts per label."""

    rows: DataFrame
    class_sizes: dict[int, int]
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    @property
    def used(self) -> DataFrame:
        return self.rows.filter("split <> 'unused'")


def stratified_split(
    df: DataFrame,
    key: str,
    test_share: float,
    seed: int = SEED,
    *,
    balanced: bool = False,
) -> Split:
    """Hold out the same fraction of each label as a test set, rounded to the nearest row.

    With ``balanced``, the majority class is first downsampled to the size of the minority class.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    sampler = StratifiedSampler(df, key, seed, "label")
    class_sizes = {label: sampler.sizes[label] for label in LABELS}
    used_sizes = (
        dict.fromkeys(LABELS, min(class_sizes.values())) if balanced else class_sizes
    )
    test_sizes = {
        label: math.floor(count * exact_ratio(test_share) + 0.5)
        for label, count in used_sizes.items()
    }
    is_test, is_used = sampler.first(test_sizes, used_sizes)
    split_df = df.withColumn(
        "split", F.when(is_test, "test").when(is_used, "train").otherwise("unused")
    )
    return Split(
        split_df,
        class_sizes,
        {label: used_sizes[label] - test_sizes[label] for label in LABELS},
        test_sizes,
    )


def value_for_label(values: Mapping[int, float]) -> Column:
    """Map each row's label to its entry in ``values``."""
    return F.when(F.col("label") == 1, values[1]).otherwise(values[0])
