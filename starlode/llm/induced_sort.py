"""External-memory induced suffix sorting with LCP values (based on Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (rising) if it is smaller than the next one and *L-type* (falling) otherwise; an *LMS* suffix
(valley) is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces all
L-type suffixes and a descending pass all S-type ones. LMS suffixes are sorted by recursing on a text of at most half
the length. Passes stream their tuples through disk-backed queues, and text-sized arrays are memory-mapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from starlode.llm.disk_queue import DiskQueue, Spool, Workspace

# Suffix positions in sorted order, and each suffix's longest common prefix (LCP) length with the previous one.
Batch = tuple[np.ndarray, np.ndarray]


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted


class _Buckets:
    """Groups a batch into per-symbol buckets using a stable sort."""

    def __init__(self, symbols: np.ndarray):
        self.order = symbols.argsort(kind="stable")
        ordered = symbols[self.order]
        bounds = np.concatenate(
            ([0], (ordered[1:] != ordered[:-1]).nonzero()[0] + 1, [len(ordered)])
        )
        self.firsts = bounds[:-1]
        self.sizes = bounds[1:] - bounds[:-1]
        self.symbols = ordered[self.firsts]

    def claim(self, cursors: np.ndarray, step: int) -> np.ndarray:
        """Allocate each symbol's next free queue priorities, advancing ``cursors`` in the direction of ``step``."""
        offsets = (cursors[self.symbols] - step * self.firsts).repeat(self.sizes)
        cursors[self.symbols] += step * self.sizes
        return offsets + np.arange(0, step * len(self.order), step)


class _PrefixMinima:
    """Induces LCP values using range minimum queries.

    The LCP of adjacent suffixes in a bucket is one more than that of their inducing suffixes, which is the minimum
    LCP scanned between those two. Values from earlier batches are retained only if no smaller value follows them.
    The first is a sentinel of -1, which gives the first suffix of every bucket an LCP of 0.
    """

    def __init__(self, text: _Text):
        self._times = np.zeros(1, np.int64)
        self._values = np.full(1, -1, text.index_type)
        self._since = text.space.zeros(text.alphabet, np.int64)

    def observe(self, lcp: np.ndarray) -> None:
        suffix_min = np.minimum.accumulate(self._values[::-1])[::-1]
        retained = np.concatenate(
            ((suffix_min[:-1] < suffix_min[1:]).nonzero()[0], [len(suffix_min) - 1])
        )
        self._earlier, next_time = len(retained), self._times[-1] + 1
        self._times = np.concatenate(
            (self._times[retained], np.arange(next_time, next_time + len(lcp)))
        )
        self._values = np.concatenate((self._values[retained], lcp))

    def induce(self, sources: np.ndarray, buckets: _Buckets) -> np.ndarray:
        """Return the induced LCPs. ``sources`` indexes the inducing suffixes in the last batch, in bucket order."""
        ends = sources + (self._earlier + 1)
        starts = _shift_right(ends, 0)
        starts[buckets.firsts] = self._times[: self._earlier].searchsorted(
            self._since[buckets.symbols]
        )
        self._since[buckets.symbols] = (
            self._times[ends[buckets.firsts + buckets.sizes - 1] - 1] + 1
        )
        levels = np.frexp(ends - starts)[1] - 1
        sparse_table = np.empty(
            (levels.max() + 1, len(self._values)), self._values.dtype
        )
        sparse_table[0] = self._values
        for level, (prev_row, next_row) in enumerate(
            zip(sparse_table, sparse_table[1:])
        ):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=next_row[: -(1 << level)],
            )
        offsets = levels * np.int64(len(self._values))
        return (
            np.minimum(
                sparse_table.take(offsets + starts),
                sparse_table.take(offsets + ends - (1 << levels)),
            )
            + 1
        )


class _Text:
    """The text at one recursion level, with its suffix types and per-symbol L-type, S-type and LMS counts."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, space: Workspace):
        self.symbols = symbols
        self.alphabet = alphabet_size
        self.space = space
        self.index_type = np.int32 if len(symbols) < 1 << 31 else np.int64
        self.rises = space.zeros(len(symbols), bool)
        self.rises[-1] = True
        for span in reversed(space.pages(len(symbols) - 1)):
            current = symbols[span]
            following = symbols[span.start + 1 : span.stop + 1]
            mismatch_indices = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            is_s_type = np.append(current < following, self.rises[span.stop])
            self.rises[span] = is_s_type[
                np.minimum.accumulate(mismatch_indices[::-1])[::-1]
            ]

        self.n_falling, self.n_rising, self.n_valleys = (
            space.zeros(alphabet_size, np.int64) for _ in range(3)
        )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        self.valley_numbers = space.zeros(len(symbols) // 2 + 1, self.index_type)
        lms_spool = Spool(space, np.int64)
        for span in space.pages(len(symbols)):
            positions = np.arange(span.start, span.stop)
            lms_positions = positions[self.is_valley(positions)]
            np.add.at(self.n_falling, symbols[span][~self.rises[span]], 1)
            np.add.at(self.n_rising, symbols[span][self.rises[span]], 1)
            np.add.at(self.n_valleys, symbols[lms_positions], 1)
            self.valley_numbers[lms_positions // 2] = lms_spool.size + np.arange(
                len(lms_positions)
            )
            lms_spool.append(lms_positions)
        self.valleys = lms_spool.finish()

    def is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.rises[positions] & ~self.rises[positions - 1]

    def along_runs(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions preceding ``positions`` within their single-symbol runs, nearest first."""
        symbol, chunks = self.symbols[positions[0]], []
        while len(positions):
            positions = positions - 1
            positions = positions[self.symbols[positions] == symbol]
            chunks.append(positions)
        return np.concatenate(chunks)

    def compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct comparison, which may stop at ``limits``."""
        lcp, active, n_compared = np.zeros(len(left), np.int64), np.arange(len(left)), 0
        while len(active):
            offsets = np.arange(
                n_compared,
                n_compared + min(1 + 3 * n_compared, 1 + 8192 // len(active)),
            )[:, None]
            lhs, rhs = (
                self.symbols.take(side[active] + offsets, mode="clip")
                for side in (left, right)
            )
            matched = (
                np.logical_and.accumulate(lhs == rhs)
                if len(offsets) > 1
                else lhs == rhs
            )
            lcp[active] += matched.sum(axis=0)
            active, n_compared = active[matched[-1]], n_compared + len(offsets)
            if limits is not None:
                active = active[limits[active] > n_compared]
        return lcp


def _align_lcp_to_next(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Pair each suffix with its LCP to the next suffix, as required for reading in reverse order."""
    carry = np.zeros(0, np.int64)
    for positions, lcp in batches:
        if len(carry) + len(positions) > 1:
            yield np.concatenate((carry, positions[:-1])), lcp[1 - len(carry) :]
        carry = positions[-1:] if len(positions) else carry
    yield carry, np.zeros_like(carry)


def _sweep(
    text: _Text, seeds: Iterable[Batch], ascending: bool, with_prefixes: bool
) -> Iterator[Batch]:
    """Yield the seeds and all suffixes they induce in sorted order. ``seeds`` must be in the opposite order."""
    sizes = (
        (text.n_falling, text.n_valleys)
        if ascending
        else (text.n_rising, text.n_falling)
    )
    heads = text.space.zeros(text.alphabet, np.int64)
    tails = text.space.zeros(text.alphabet, np.int64)
    direction = slice(None, None, 1 if ascending else -1)
    np.cumsum(np.add(*sizes, out=heads)[direction], out=tails[direction])
    np.subtract(tails, heads, out=heads)
    queue = DiskQueue(text.space, int(tails[direction][-1]), text.index_type)
    if not ascending:
        queue.push(heads[:1], np.array([len(text.symbols) - 1]), np.zeros(1, np.int64))
    for positions, lcp in _align_lcp_to_next(seeds):
        buckets = _Buckets(text.symbols[positions])
        queue.push(
            buckets.claim(tails, -1) - 1, positions[buckets.order], lcp[buckets.order]
        )

    minima = _PrefixMinima(text)
    last_pos = 0 if ascending else len(text.symbols) - 1
    n_popped = 0
    done_symbol = 0
    for positions, lcp in queue.drain():
        if with_prefixes:
            # No LCP is induced at the boundary between a bucket's induced suffixes and its seeds, or deep in a run.
            unknown = (lcp == 0).nonzero()[0]
            lcp[unknown] = text.compare(
                _shift_right(positions, last_pos)[unknown], positions[unknown]
            )
            minima.observe(lcp)
        last_pos = positions[-1]
        n_popped = n_popped + len(positions)
        preceding = text.symbols[positions - 1]
        sources = (
            (text.rises[positions - 1] != ascending)
            & (preceding != done_symbol)
            & (positions > 0)
        ).nonzero()[0]
        if len(sources):
            buckets = _Buckets(preceding[sources])
            symbol = text.symbols[last_pos]
            sources = sources[buckets.order]
            is_self_inducing = n_popped == heads[symbol] < tails[symbol]
            induced_lcp = (
                minima.induce(sources, buckets)
                if with_prefixes
                else np.zeros_like(sources)
            )
            queue.push(buckets.claim(heads, 1), positions[sources] - 1, induced_lcp)
            if is_self_inducing:
                # The bucket's remaining suffixes all lie in runs of its own symbol, so push them in a single batch.
                remaining = text.along_runs(
                    positions[sources[preceding[sources] == symbol]] - 1
                )
                done_symbol = symbol
                queue.push(
                    np.arange(heads[symbol], tails[symbol]),
                    remaining,
                    np.zeros_like(remaining),
                )
                heads[symbol] = tails[symbol]
        yield positions, lcp


def _induce(
    text: _Text, lms_batches: Iterable[Batch], with_prefixes: bool
) -> Iterator[Batch]:
    def induce_l_type() -> Iterator[Batch]:
        for positions, lcp in _sweep(text, lms_batches, True, with_prefixes):
            is_l_type = ~text.rises[positions]
            yield positions[is_l_type], lcp[is_l_type]

    return _sweep(text, induce_l_type(), False, with_prefixes)


def _reduce_text(text: _Text) -> tuple[np.ndarray, int]:
    """Replace each LMS substring with its rank, and return the reduced text and its alphabet size."""
    lms_positions = text.valleys
    seeds = (
        (lms_positions[span], np.zeros_like(lms_positions[span]))
        for span in text.space.pages(len(lms_positions))
    )
    reduced = text.space.zeros(len(lms_positions), text.index_type)
    n_distinct = 0
    last_pos = 0
    last_length = 0
    for positions, _ in _induce(text, seeds, with_prefixes=False):
        starts = positions[text.is_valley(positions)]
        if len(starts):
            lms_indices = text.valley_numbers[starts // 2]
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            lcp = text.compare(_shift_right(starts, last_pos), starts, lengths)
            ranks = n_distinct + np.cumsum(
                (lengths != _shift_right(lengths, last_length)) | (lcp < lengths)
            )
            reduced[lms_indices], n_distinct, last_pos, last_length = (
                ranks,
                int(ranks[-1]),
                starts[-1],
                lengths[-1],
            )
    return np.subtract(n_distinct, reduced, out=reduced), n_distinct


def _sort_lms_suffixes(text: _Text) -> Iterator[Batch]:
    reduced, alphabet_size = _reduce_text(text)
    if alphabet_size < len(reduced):
        sorted_batches = sorted_suffixes(reduced, alphabet_size, text.space)
    else:
        queue = DiskQueue(text.space, alphabet_size, text.index_type)
        for span in text.space.pages(alphabet_size):
            queue.push(
                alphabet_size - 1 - reduced[span],
                np.arange(span.start, span.stop),
                np.zeros_like(reduced[span]),
            )
        sorted_batches = queue.drain()
    last_index = len(reduced) - 1
    for indices, reduced_lcp in sorted_batches:
        positions = text.valleys[indices]
        left = text.valleys[indices + reduced_lcp]
        right = text.valleys[_shift_right(indices, last_index) + reduced_lcp]
        yield positions, (
            left - positions + text.compare(left, right)
            if len(reduced) > 1
            else reduced_lcp
        )
        last_index = indices[-1]


def sorted_suffixes(
    symbols: np.ndarray, alphabet_size: int, space: Workspace
) -> Iterator[Batch]:
    """Return batches of all suffixes in descending order, with their LCP values.

    Requires at least two symbols, all below ``alphabet_size``. The last symbol, and only the last, must be 0.
    """
    text = _Text(symbols, alphabet_size, space)
    return _induce(text, _sort_lms_suffixes(text), with_prefixes=True)
