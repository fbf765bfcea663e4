"""Exact substring deduplication: use suffix sorting to remove every long passage that occurs more than once.

A *window* is the first ``min_length`` bytes of a suffix. Its *minimizer* is the minimum hash of its 32-byte substrings,
so equal windows have equal minimizers, and adjacent windows usually do too. A *segment* is a run of windows with the
same minimizer. Segments are the unit of shuffling: they co-locate equal windows in one task, along with the text needed
to sort them, at a cost of a few bytes per suffix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    change_mask,
    uint64_windows,
    to_list_array,
    slice_by_bytes,
    concat_ranges,
    mix64,
)
from swathkit.llm.frames import (
    nest_row,
    materialize,
    text_or_empty,
    limit_arrow_batch_size,
    with_struct_fields,
)
from swathkit.llm.suffix_sort import PERIOD, SuffixSorter, tie_mask
from swathkit.operators.lookup import Lookup

_SEED_BYTES = 32
# Number of windows hashed per chunk, so that the arrays fit in the CPU cache regardless of text length.
_CHUNK_WINDOWS = 1 << 16
# Composite document key: the id, plus a hash of the text to disambiguate duplicate ids.
_DOCUMENT_KEYS = ["id", "version"]
_WINDOWS_SCHEMA = "id bigint, version int, start int, windows int"
_SEGMENT_INDEX_SCHEMA = f"{_WINDOWS_SCHEMA}, minimizer bigint, occurrences bigint"
_SEGMENTS_SCHEMA = "id bigint, version int, start int, minimizer bigint, text binary"


def _find_minimizers(
    data: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in a chunk where the minimizing 32-byte substring changes, and each new substring's hash."""
    hashes = uint64_windows(data)[: len(data) - 7] * GOLDEN_GAMMA
    for step in (8, 16):
        hashes = ((hashes ^ hashes >> 29)[:-step] + hashes[step:]) * GOLDEN_GAMMA
    # Pack the position into the low 32 bits, so that a window's minimum hash also gives its argmin.
    min_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = min_length - _SEED_BYTES + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    run_starts = np.flatnonzero(change_mask(min_hashes))
    return run_starts, mix64(hashes[min_hashes[run_starts] & 0xFFFFFFFF]).view(np.int64)


def _find_segments(texts: Texts, min_length: int) -> Iterator[dict[str, np.ndarray]]:
    """Yield the segments of ``texts`` by chunk. In periodic text, a segment has many ``occurrences`` of its minimizer."""
    window_ends = np.maximum(texts.ends - min_length + 1, texts.starts)
    boundaries = np.append(texts.starts, window_ends)
    for begin in range(0, len(texts.data) - min_length, _CHUNK_WINDOWS):
        end = min(begin + _CHUNK_WINDOWS, len(texts.data) - min_length)
        run_starts, hashes = _find_minimizers(
            texts.data[begin : end + min_length - 1], min_length
        )
        splits = np.union1d(
            run_starts + begin, boundaries[(begin < boundaries) & (boundaries < end)]
        )
        text_idx = texts.owners(splits)
        in_bounds = splits < window_ends[text_idx]
        splits, text_idx, window_counts = (
            splits[in_bounds],
            text_idx[in_bounds],
            np.diff(splits, append=end)[in_bounds],
        )
        minimizers = hashes[np.searchsorted(run_starts + begin, splits, "right") - 1]
        segment_starts = np.flatnonzero(change_mask(minimizers) | change_mask(text_idx))
        yield {
            "position": splits[segment_starts],
            "windows": np.add.reduceat(window_counts, segment_starts).astype(np.int32),
            "minimizer": minimizers[segment_starts],
            "occurrences": np.diff(segment_starts, append=len(splits)),
        }


def _to_document_offsets(
    rows: pa.RecordBatch, texts: Texts, positions: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Convert positions in ``texts`` to a batch of document keys and ``start`` offsets, followed by ``columns``."""
    text_idx = texts.owners(positions)
    starts = positions - texts.starts[text_idx]
    if "start" in rows.schema.names:
        starts += rows["start"].to_numpy()[text_idx]
    key_columns = {name: rows[name].take(text_idx) for name in _DOCUMENT_KEYS}
    return pa.record_batch({**key_columns, "start": starts.astype(np.int32), **columns})


def _iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            yield batch[chunk], Texts.of(batch["text"][chunk])


def _window_run_bounds(
    runs_by_text: pa.ListArray, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions in ``texts`` of the window runs listed for each text."""
    runs = runs_by_text.flatten()
    begins = (
        np.repeat(texts.starts, runs_by_text.value_lengths().fill_null(0).to_numpy())
        + runs.field("start").to_numpy()
    )
    return begins, begins + runs.field("windows").to_numpy()


def _index_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _iter_text_slices(batches):
        for segments in _find_segments(texts, min_length):
            columns = {
                name: segments[name] for name in ("windows", "minimizer", "occurrences")
            }
            yield _to_document_offsets(rows, texts, segments["position"], **columns)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments with their text, skipping those already known to be ``unique``."""
    for rows, texts in _iter_text_slices(batches):
        is_candidate = np.ones(len(texts.data), bool)
        is_candidate[_window_run_bounds(rows["unique"], texts)[0]] = False
        data = texts.data.tobytes()
        for segments in _find_segments(texts, min_length):
            keep_mask = is_candidate[segments["position"]]
            begins = segments["position"][keep_mask]
            ends = begins + segments["windows"][keep_mask] + min_length - 1
            text = pa.array(
                [data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
                pa.binary(),
            )
            yield _to_document_offsets(
                rows,
                texts,
                begins,
                minimizer=segments["minimizer"][keep_mask],
                text=text,
            )


def _shard_by_minimizer(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into shards without splitting a minimizer across shards. Input must be sorted by minimizer."""
    pending = []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], shard_bytes):
            rows = pa.concat_batches([*pending, batch[chunk]])
            minimizers = rows["minimizer"].to_numpy()
            last_group_start = int(np.searchsorted(minimizers, minimizers[-1]))
            pending = [rows[last_group_start:]]
            if last_group_start:
                yield rows[:last_group_start]
    yield from pending


def _find_unique_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that differ from their suffix array neighbours and whose segment has no duplicate."""
    for shard in _shard_by_minimizer(batches, shard_bytes):
        texts = Texts.of(shard["text"])
        window_counts = texts.ends - texts.starts - min_length + 1
        suffixes = concat_ranges(texts.starts, window_counts)
        is_unique = np.zeros(len(texts.data), bool)
        is_unique[suffixes] = np.repeat(shard["copies"].to_numpy() == 1, window_counts)
        for bucket, tied in SuffixSorter(texts.data, min_length).buckets(suffixes):
            is_unique[bucket[tie_mask(tied)]] = False
        edges = np.flatnonzero(np.diff(is_unique, prepend=False))
        yield _to_document_offsets(
            shard,
            texts,
            edges[::2],
            windows=(edges[1::2] - edges[::2]).astype(np.int32),
        )


def _remove_spans(
    texts: Texts, unique_runs: pa.ListArray, min_length: int
) -> pa.StructArray:
    """Return the spans covered by windows outside ``unique_runs``, and the remaining bytes. The runs may overlap."""
    unique_begins, unique_ends = _window_run_bounds(unique_runs, texts)
    begins = np.sort(np.append(texts.starts, unique_ends))
    ends = np.sort(
        np.append(unique_begins, np.maximum(texts.ends - min_length + 1, texts.starts))
    )
    begins, ends = begins[begins < ends], ends[begins < ends] + min_length - 1
    is_new_span = begins > np.append(-1, ends)[:-1]
    begins = begins[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    text_idx = texts.owners(begins)
    span_counts = np.bincount(text_idx, minlength=len(texts.starts))
    spans = pa.StructArray.from_arrays(
        [begins - texts.starts[text_idx], ends - texts.starts[text_idx]],
        ["start", "end"],
    )
    data = texts.data.tobytes()
    gaps = zip(
        np.sort(np.append(texts.starts, ends)).tolist(),
        np.sort(np.append(begins, texts.ends)).tolist(),
    )
    kept_bytes = pc.binary_join(
        to_list_array(
            pa.array([data[begin:end] for begin, end in gaps]), span_counts + 1
        ),
        b"",
    )
    return pa.StructArray.from_arrays(
        [to_list_array(spans, span_counts), kept_bytes], ["removed", "kept"]
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per distinct segment. Its location comes from an arbitrary copy and only matters if it is unique."""
    location_columns = (
        F.any_value(name).alias(name) for name in (*_DOCUMENT_KEYS, "start")
    )
    return segments_df.groupBy("minimizer", "text").agg(
        F.sum("copies").alias("copies"), *location_columns
    )


def _split_skewed_minimizers(
    segments_df: DataFrame, skewed_keys: Lookup, min_length: int
) -> DataFrame:
    """Explode the segments of skewed minimizers into individual windows, each keyed by a hash of all its bytes."""
    flagged_df = skewed_keys.join_to(
        segments_df.filter("minimizer IS NOT NULL"), "text", "left"
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - min_length))
    window_text = F.substr("text", F.col("skip") + 1, F.lit(min_length))
    windows_df = (
        flagged_df.filter("crowded")
        .withColumn("skip", offsets)
        .withColumns(
            {
                "minimizer": F.xxhash64(window_text),
                "text": window_text,
                "start": F.col("start") + F.col("skip"),
            }
        )
    )
    return (
        flagged_df.filter("crowded IS NULL")
        .drop("crowded")
        .unionByName(_deduplicate_segments(windows_df))
    )


def _group_by_document(windows_df: DataFrame) -> DataFrame:
    return windows_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "windows")).alias("unique")
    )


def _find_unique_windows(
    texts_df: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that occur once. Tracking these instead of duplicates avoids visiting every copy."""
    index_df = texts_df.mapInArrow(
        partial(_index_segments, min_length=min_length), _SEGMENT_INDEX_SCHEMA
    )
    stats_df = index_df.groupBy("minimizer").agg(
        (F.sum("occurrences") == 1).alias("alone"),
        (F.sum(F.col("windows") + min_length) > shard_bytes).alias("crowded"),
        *(
            F.any_value(name).alias(name)
            for name in (*_DOCUMENT_KEYS, "start", "windows")
        ),
    )
    stats_df = stats_df.filter("alone OR crowded").withColumn(
        "minimizer", F.when(F.col("crowded"), F.col("minimizer"))
    )
    stats_df = materialize(stats_df, "minimizers")
    singletons_df = stats_df.filter("alone").select(*_DOCUMENT_KEYS, "start", "windows")
    skewed_keys = Lookup.of(
        stats_df.filter("crowded").select("minimizer", "crowded"), ["minimizer"]
    )

    segments_df = texts_df.join(
        _group_by_document(singletons_df), _DOCUMENT_KEYS, "left"
    ).mapInArrow(partial(_extract_segments, min_length=min_length), _SEGMENTS_SCHEMA)
    distinct_df = _split_skewed_minimizers(
        _deduplicate_segments(segments_df.withColumn("copies", F.lit(1))),
        skewed_keys,
        min_length,
    )
    unique_df = (
        distinct_df.repartition("minimizer")
        .sortWithinPartitions("minimizer")
        .mapInArrow(
            partial(_find_unique_runs, min_length=min_length, shard_bytes=shard_bytes),
            _WINDOWS_SCHEMA,
        )
    )
    return singletons_df.unionByName(materialize(unique_df, "unique-windows"))


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 200,
    *,
    shard_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document; matches never cross
    document boundaries. Adds ``removed``, the maximal removed byte ranges as ``start`` and exclusive ``end``, and
    ``kept``, the remaining bytes, which is binary because a range may end inside a character. Existing columns with
    these names are overwritten. The result is exact: hashes only determine where a suffix is sorted.

    Minimizers are counted first, since a suffix whose minimizer occurs once is unique and does not need to be shuffled.
    Duplicate segments are aggregated before the shuffle and sorted only once. Tasks sort shards of about
    ``shard_bytes`` with a :class:`SuffixSorter`; a skewed minimizer with more text than that is split across tasks.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate rows count as repeats of
    each other. Rows with a null or duplicate id are processed normally. Empty input gives empty output.
    """
    if min_length < 2 * PERIOD:
        raise ValueError(f"Repeats must be at least {2 * PERIOD} bytes long.")
    limit_arrow_batch_size(documents.sparkSession)
    text = text_or_empty(text_column).cast("binary")
    keyed_df = nest_row(
        documents,
        id=F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64(text)),
        version=F.hash(text),
    )
    nested_text = text_or_empty(f"row.{text_column}").cast("binary")
    unique_df = _find_unique_windows(
        keyed_df.select(*_DOCUMENT_KEYS, nested_text.alias("text")),
        min_length,
        shard_bytes,
    )

    @F.arrow_udf("removed array<struct<start bigint, end bigint>>, kept binary")
    def remove_duplicates(texts: pa.Array, unique_runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(Texts.of(texts[chunk]), unique_runs[chunk], min_length)
                for chunk in slice_by_bytes(texts)
            ]
        )

    joined_df = keyed_df.join(_group_by_document(unique_df), _DOCUMENT_KEYS, "left")
    return with_struct_fields(
        joined_df, remove_duplicates(nested_text, "unique"), keep="row.*"
    )
