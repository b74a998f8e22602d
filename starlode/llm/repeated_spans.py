"""Exact substring deduplication: use suffix arrays to remove byte spans that occur more than once in the corpus.

A single suffix array over the corpus would run as one task. Instead, each window of ``min_length`` bytes selects a
content-defined anchor by winnowing (Schleimer, Wilkerson and Aiken, 2003), and consecutive windows with the same
anchor form a *segment*. Identical windows share the substring starting at the anchor (the *core*), so partitioning
segments by core puts them in the same shard. Each shard then sorts its suffixes and finds repeats from their longest
common prefixes (LCP).

Two optimisations preserve the result: a segment whose core occurs once has no repeats and is skipped, and identical
segments, which are duplicates in full, are sent to a shard only once. A skewed core with too many distinct segments
is re-segmented using longer cores.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.arrays import byte_view, run_starts, text_batches
from starlode.llm.disk_queue import Spool, Workspace
from starlode.llm.induced_sort import sorted_suffixes
from starlode.llm.tables import (
    KEY,
    key_columns,
    stage,
    unpack_row,
    text_or_empty,
    join_results,
)
from starlode.operators.joins import lookup_join
from starlode.session import shared_folder, task_count
from starlode.sources import files

# Each text to be segmented is a chunk or segment of a document, starting at byte offset ``base``.
_TEXT_KEY = [*KEY, "base"]
_SEGMENT_SCHEMA = """
    row_id long, row_digest long, base int, start int, length int, end int,
    copies long, anchors long, core long, content binary
"""
_SPAN_SCHEMA = "row_id long, row_digest long, start int, end int"
_END, _SEPARATOR, _FIRST_BYTE = range(3)
_WINDOWS_PER_PART = 1 << 18
_REFINEMENT = 16
_WINDOW_BATCH_SIZE = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _find_anchors(
    data: np.ndarray, min_length: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor changes, and the corresponding anchors.

    A window's anchor is its minimizer: among its first ``spacing`` positions, the leftmost one whose next eight
    bytes have the lowest hash.
    """
    unused_bits = np.uint64(8 * max(8 - (min_length - spacing + 1), 0))
    padded = np.append(data, np.zeros(8, np.uint8))
    ngrams = np.ndarray(len(data), "<u8", padded, strides=1)
    num_windows = len(data) - min_length + 1
    results = [np.zeros((2, 0), np.int64)]
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        ranks = (
            ngrams[offset : min(offset + _WINDOW_BATCH_SIZE, num_windows) + spacing - 1]
            << unused_bits
        ) * _GOLDEN_RATIO
        ranks = ranks >> np.uint64(32) << np.uint64(32) | np.arange(
            len(ranks), dtype=np.uint64
        )
        width = 1
        while width < spacing:
            step = min(width, spacing - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        changes = np.flatnonzero(run_starts(ranks))
        results.append(offset + np.array([changes, ranks[changes].astype(np.uint32)]))
    starts, anchors = np.hstack(results)
    changes = run_starts(anchors)
    return starts[changes], anchors[changes]


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of each byte range as a pair of int64 values."""
    digests = (
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _hash_segments(
    texts: pa.RecordBatch, min_length: int, spacing: int
) -> pa.RecordBatch:
    """Split the texts into segments and hash each segment's core and content.

    In periodic text the anchor changes every period, so identical adjacent segments are collapsed into one row
    whose ``copies`` extend to ``end``. Other adjacent segments with the same core are merged into one segment with
    multiple ``anchors``.
    """
    data, offsets = byte_view(texts["text"])
    changes, anchors = _find_anchors(data, min_length, spacing)
    starts = np.union1d(changes, offsets[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + min_length - 1, offsets[rows + 1]
    )
    starts, ends, rows = (
        column[ends - starts >= min_length] for column in (starts, ends, rows)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    data = data.tobytes()
    core_hashes = _hash_ranges(data, anchors, anchors + min_length - spacing + 1)[:, 0]
    content_hashes = _hash_ranges(data, starts, ends)

    is_run_start = run_starts(rows, *content_hashes.T)
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    first_idx = np.flatnonzero(
        run_starts(rows, core_hashes, is_singleton) | (is_run_start & ~is_singleton)
    )
    counts = np.diff(first_idx, append=len(rows))
    run_ends = ends[first_idx + counts - 1]
    is_merged = is_singleton[first_idx] & (counts > 1)
    starts, ends, content_hashes = (
        starts[first_idx],
        np.where(is_merged, run_ends, ends[first_idx]),
        content_hashes[first_idx],
    )
    content_hashes[is_merged] = _hash_ranges(data, starts[is_merged], ends[is_merged])

    text_keys = texts.select(_TEXT_KEY).take(rows[first_idx])
    shift = text_keys["base"].to_numpy() - offsets[rows[first_idx]]
    columns = {
        "start": (starts + shift).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "end": (run_ends + shift).astype(np.int32),
        "copies": np.where(is_merged, 1, counts),
        "anchors": np.where(is_merged, counts, 1),
        "core": core_hashes[first_idx],
        "content": pa.Array.from_buffers(
            pa.binary(16), len(first_idx), [None, pa.py_buffer(content_hashes)]
        ).cast(pa.binary()),
    }
    return pa.record_batch({**dict(zip(_TEXT_KEY, text_keys.columns)), **columns})


def _find_shard_spans(
    batches: Iterator[pa.RecordBatch], min_length: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's segments covered by windows that occur more than once in the shard."""
    symbols = Spool(space, np.uint16)
    metadata_spools = [Spool(space, np.int64) for _ in range(4)]
    for batch in text_batches(batches):
        data, offsets = byte_view(batch["text"])
        segment_starts = symbols.size + offsets[:-1] + np.arange(len(batch))
        for spool, column in zip(
            metadata_spools, [*batch.select(_TEXT_KEY).columns, segment_starts]
        ):
            spool.append(np.asarray(column))
        symbols.append(
            np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
        )
    metadata_spools[-1].append(np.array([symbols.size]))
    symbols.append(np.array([_END]))
    ids, digests, bases, segment_starts = (spool.finish() for spool in metadata_spools)

    is_repeated = space.zeros(symbols.size, bool)
    prev_position = 0
    for positions, lcp in sorted_suffixes(symbols.finish(), _FIRST_BYTE + 256, space):
        match_idx = np.flatnonzero(lcp >= min_length)
        is_repeated[positions[match_idx]] = is_repeated[
            np.append(prev_position, positions)[match_idx]
        ] = True
        prev_position = positions[-1]

    for page in space.pages(len(is_repeated)):
        windows = page.start + np.flatnonzero(is_repeated[page])
        rows = np.searchsorted(segment_starts, windows, "right") - 1
        windows, rows = (
            column[windows + min_length < segment_starts[rows + 1]]
            for column in (windows, rows)
        )
        is_span_start = run_starts(windows - np.arange(len(windows)))
        rows = rows[is_span_start]
        starts, ends = (
            windows[is_span_start],
            windows[np.roll(is_span_start, -1)] + min_length,
        )
        starts, ends = (
            (bound - segment_starts[rows] + bases[rows]).astype(np.int32)
            for bound in (starts, ends)
        )
        yield pa.record_batch(
            [ids[rows], digests[rows], starts, ends], [*KEY, "start", "end"]
        )


def _extract_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each segment as a separate text, with its ``core`` and that core's total segment bytes (``volume``)."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            data, offsets = byte_view(batch["text"])
            rows = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
            starts, lengths, core_hashes, core_sizes = (
                batch["segments"].flatten().flatten()
            )
            buffer_offsets = (offsets[:-1] - batch["base"].to_numpy())[
                rows
            ] + starts.to_numpy()
            substrings = [
                data[offset : offset + length].tobytes()
                for offset, length in zip(buffer_offsets, lengths.to_numpy())
            ]
            columns = [
                *batch.select(KEY).take(rows).columns,
                starts,
                pa.array(substrings, pa.binary()),
                core_hashes,
                core_sizes,
            ]
            yield pa.record_batch(columns, [*_TEXT_KEY, "text", "core", "volume"])

    segments_by_text = segments.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "length", "core", "volume")).alias("segments")
    )
    schema = (
        "row_id long, row_digest long, base int, text binary, core long, volume long"
    )
    return (
        lookup_join(texts, segments_by_text, _TEXT_KEY)
        .mapInArrow(slice_batches, schema)
        .dropDuplicates(_TEXT_KEY)
    )


def _classify_segments(
    texts: DataFrame, min_length: int, spacing: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments whose core recurs beyond exact duplicates."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _hash_segments(batch, min_length, spacing)
            for batch in text_batches(batches, spacing << 12)
        )

    segments = stage(texts.mapInArrow(segment_batches, _SEGMENT_SCHEMA), "segments")
    repeated_cores = (
        segments.groupBy("core")
        .agg(F.expr("sum(copies * anchors) AS total"))
        .filter("total > 1")
        .select("core")
    )
    segments = stage(
        lookup_join(segments, repeated_cores, "core", "left_semi"), "recurring-segments"
    )

    first_values = [
        F.first(name).alias(name) for name in (*_TEXT_KEY, "start", "length", "anchors")
    ]
    variants = stage(
        segments.groupBy("core", "content").agg(
            F.sum("copies").alias("total"), *first_values
        ),
        "variants",
    )
    duplicates = lookup_join(
        segments, variants.filter("total > 1").select("content"), "content", "left_semi"
    )
    shared_cores = variants.groupBy("core").agg(
        F.sum("anchors").alias("rivals"), F.sum("length").alias("volume")
    )
    shared_cores = shared_cores.filter("rivals > 1").drop("rivals")
    return duplicates.select(*KEY, "start", "end"), stage(
        _extract_segments(texts, lookup_join(variants, shared_cores, "core")),
        "excerpts",
    )


def _chunk_texts(docs: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window lies in exactly one chunk."""
    texts = docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))
    last_window = F.length("text") - min_length
    bases = F.when(
        last_window >= 0, F.sequence(F.lit(0), last_window, F.lit(_WINDOWS_PER_PART))
    )
    chunk = F.substring("text", F.col("base") + 1, _WINDOWS_PER_PART + min_length - 1)
    return texts.withColumn("base", F.explode(bases)).select(
        *_TEXT_KEY, chunk.alias("text")
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    folder = files.qualify_path(spark, f"{shared_folder(spark)}/suffix-queues")
    if not folder.startswith("file:"):
        return None
    files.make_folder(spark, folder)
    return folder.removeprefix("file:")


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_length: int = 400,
    shard_bytes: int = 2 << 20,
    space: Workspace | None = None,
) -> DataFrame:
    """Return possibly overlapping byte spans (``KEY``, ``start``, ``end``) that together cover all repeated windows.

    Shards hold about ``shard_bytes``, and a single core may fill at most half a shard. Queues and arrays spill to
    the shared folder if it is a mounted file system. Object stores cannot be memory-mapped, so in that case shards
    stay in memory, at about 50 bytes per input byte, unless ``space`` points to a folder mounted on the executors.
    """
    spark = docs.sparkSession
    space = space or Workspace(_mounted_shared_folder(spark))

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_shard_spans(batches, min_length, space)

    texts = _chunk_texts(docs, min_length)
    span_dfs = []
    spacing = max(min_length * 5 // 8, 1)
    while True:
        duplicate_spans, candidates = _classify_segments(texts, min_length, spacing)
        is_skewed = (F.col("volume") > shard_bytes // 2) & F.lit(spacing > 1)
        bytes_by_skew = dict(
            candidates.groupBy(is_skewed).agg(F.sum(F.length("text"))).collect()
        )
        shard_id = F.pmod(
            "core",
            F.lit(
                task_count(
                    spark, bytes_by_skew.get(False, 0), shard_bytes // 8, shard_bytes
                )
            ),
        )
        shards = (
            candidates.filter(~is_skewed).withColumn("shard", shard_id).groupBy("shard")
        )
        span_dfs += [duplicate_spans, shards.applyInArrow(sort_shard, _SPAN_SCHEMA)]
        if True not in bytes_by_skew:
            return reduce(DataFrame.unionByName, span_dfs)
        texts = candidates.filter(is_skewed).select(*_TEXT_KEY, "text")
        spacing = -(-spacing // _REFINEMENT)


def _merge_and_remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def merge_and_remove(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        counts = span_lists.value_lengths().fill_null(0).to_numpy()
        # Shift each row's spans into a disjoint range so a single running maximum works across all rows.
        shift = np.repeat(np.arange(len(texts)) << 32, counts)
        starts, ends = (
            bound.to_numpy() + shift for bound in span_lists.flatten().flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        is_span_start = starts > np.append(-1, max_ends)[:-1]
        starts, ends = starts[is_span_start], max_ends[np.roll(is_span_start, -1)]
        offsets = np.searchsorted(starts, np.arange(len(texts) + 1) << 32).astype(
            np.int32
        )
        starts, ends = starts.astype(np.int32), ends.astype(np.int32)
        cleaned_texts = [
            text
            and b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *ends[span_slice]], [*starts[span_slice], None]
                )
            )
            for text, span_slice in zip(
                texts.to_pylist(), itertools.starmap(slice, itertools.pairwise(offsets))
            )
        ]
        merged_spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        return pa.StructArray.from_arrays(
            [merged_spans, pa.array(cleaned_texts, pa.binary())], ["spans", "kept"]
        )

    return merge_and_remove(F.when(spans.isNotNull(), text), spans)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every row with the merged ``spans`` (``start``, ``end``) removed from it and the remaining ``kept`` bytes.

    ``kept`` is binary because a span boundary may fall inside a multi-byte character.
    """
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    joined = join_results(docs, stage(spans_by_doc, "spans")).withColumn(
        "cut", _merge_and_remove_spans(text, F.col("spans"))
    )
    return unpack_row(
        joined, {"spans": F.col("cut.spans"), "kept": F.coalesce("cut.kept", text)}
    )


def drop_repeated_spans(docs: DataFrame, *, min_length: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document; matches never cross document
    boundaries. Nothing is removed from null, empty or short texts. Each row is a separate document regardless of its
    id, so duplicate rows count as repeats.
    """
    return remove_spans(docs, find_repeated_spans(docs, min_length=min_length))
