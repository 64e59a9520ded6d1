"""Exact substring deduplication of a corpus using sharded suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Each *window* of the minimum length has an *anchor* (minimizer): the lowest hash of the n-grams in it.
Identical windows have the same anchor, so after partitioning by anchor each shard can be searched
independently. Consecutive windows that share an anchor are grouped into a *segment*.

Segments whose anchor occurs only once cannot contain a duplicate and are filtered out. Identical
segments are deduplicated and sent to their shard once, with a count. If a skewed anchor still has too
many distinct segments for one shard, they are processed recursively with longer, more selective n-grams.
"""

from collections.abc import Callable, Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from invoice_chaser.llm.arrays import (
    iter_batch_ranges,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
    mix_hashes,
)
from invoice_chaser.llm.frames import (
    ROW_KEY,
    Workspace,
    wrap_rows,
    materialize_until_release,
    build_row_key,
    select_id_and_text,
    unwrap_rows,
)
from invoice_chaser.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from invoice_chaser.llm.tasks import (
    Columns,
    slice_batches_by_bytes,
    map_partitions,
    align_batches_to_groups,
)
from invoice_chaser.operators.skew import aggregate_per_key

SEGMENT_KEY = ["anchor", "digest"]

# This byte never occurs in UTF-8, so a match cannot extend across it.
_SEPARATOR = 0xFF

_WORD_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 13
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum length of a repeated substring and approximate size of a suffix array shard, in bytes."""

    min_bytes: int = 200
    shard_bytes: int = 1 << 18

    def __post_init__(self):
        if (
            not _WORD_BYTES
            <= self.min_bytes
            <= min(self.shard_bytes, _WINDOWS_PER_BATCH)
        ):
            raise ValueError(f"settings out of range: {self}")


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, UTF-8 byte `spans` to remove, and remaining bytes (`kept`).

    A byte is removed if it lies in a substring of `min_bytes` that also starts at another position, in
    the same document or any other, even if the two overlap. All occurrences are removed. Spans are
    merged and sorted, each with a `start` and an exclusive `end`.

    Null text is treated as empty, and long texts are never truncated. Ids may be null or duplicated:
    each row is a separate document, so every substring of a duplicate row counts as repeated.
    """
    rows = _with_spans(select_id_and_text(docs), config)
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    deduped_df = rows.select(
        "row.doc_id",
        data.alias("data"),
        _remove_spans(data, whole_characters=False).alias("cut"),
    )
    return deduped_df.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        coalesce("cut.spans", array()).alias("spans"),
        coalesce("cut.kept", "data").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    before_cut: Callable[[Column], Column] = lambda text: text,
    after_cut: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from each text, preserving all columns.

    A character partly covered by a span is removed entirely. Null text stays null, and fully duplicated
    text becomes empty. The `before_cut` and `after_cut` hooks apply only to texts with spans to remove;
    `before_cut` must preserve byte offsets.
    """
    text = col("row.text").cast("string")
    prepared_text = col("uncut")
    rows = _with_spans(docs, config).withColumn(
        "uncut", when(col("spans").isNotNull(), before_cut(text))
    )
    deduped_text = after_cut(
        _remove_spans(prepared_text.cast("binary"), whole_characters=True)["kept"].cast(
            "string"
        )
    )
    return unwrap_rows(
        rows, when(prepared_text.isNotNull(), deduped_text).otherwise(text)
    )


def _with_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Wrap documents with `wrap_rows` and add their possibly overlapping repeated `spans` (null if none)."""
    corpus = select_id_and_text(docs).select(
        *build_row_key(),
        col("text").cast("binary").alias("data"),
        lit(1).alias("copies"),
    )
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_duplicate_spans(
            corpus, max(_WORD_BYTES, config.min_bytes // 4), config, workspace
        )
        spans = materialize_until_release(
            spans.groupBy(ROW_KEY).agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    return wrap_rows(docs).join(spans.hint("merge"), ROW_KEY, "left")


def _find_duplicate_spans(
    corpus: DataFrame, ngram_size: int, config: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Find the spans (`start`, `end`) covering repeated windows. `corpus` needs the row key, `data` and `copies`."""
    corpus = corpus.filter(length("data") >= config.min_bytes)
    with Workspace(corpus.sparkSession) as temp_workspace:
        segments = temp_workspace.keep(
            _build_segments(corpus, ngram_size, config.min_bytes)
        )
        repeated_anchors = aggregate_per_key(
            segments, ["anchor"], F.sum("copies").alias("copies")
        ).filter(col("copies") > 1)
        candidates = workspace.keep(
            segments.join(repeated_anchors.hint("merge"), "anchor", "left_semi")
        )
    distinct_segments = workspace.keep(_deduplicate_segments(candidates, corpus))

    anchor_sizes = aggregate_per_key(
        distinct_segments, ["anchor"], F.sum(length("data")).alias("size")
    )
    skewed_anchors = workspace.keep_narrow(
        anchor_sizes.filter(
            (col("size") > config.shard_bytes) & lit(ngram_size < config.min_bytes)
        )
    )
    if skewed_anchors.isEmpty():
        spans = _find_segment_spans(distinct_segments, config)
    else:
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumnsRenamed(dict(zip(SEGMENT_KEY, ROW_KEY)))
        next_ngram_size = config.min_bytes - (config.min_bytes - ngram_size) // 8
        spans = _find_segment_spans(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"), config
        )
        spans = spans.union(
            _find_duplicate_spans(skewed_segments, next_ngram_size, config, workspace)
        )

    start = col("place") + col("start")
    end = col("last_place") + col("end")
    return candidates.join(workspace.keep_narrow(spans), SEGMENT_KEY).select(
        *ROW_KEY, start.alias("start"), end.alias("end")
    )


def _build_segments(corpus: DataFrame, ngram_size: int, window_size: int) -> DataFrame:
    """Split each row into segments and return their keys and offsets, without the payload bytes.

    Periodic text produces long runs of the same segment. Each run is collapsed into one row, with its
    first offset in `place` and its last in `last_place`.
    """

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "data", 1 << 20):
            data, offsets = flatten_bytes(batch["data"])
            row_indices, starts, ends, anchors = _compute_segment_bounds(
                data, offsets, ngram_size, window_size
            )
            view = memoryview(data)
            digests = (
                xxhash.xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts, ends, strict=True)
            )
            digests = np.fromiter(digests, np.uint64, len(starts))
            run_starts = np.flatnonzero(
                mark_run_starts(row_indices)
                | mark_run_starts(anchors)
                | mark_run_starts(digests)
            )
            run_lengths = np.diff(run_starts, append=len(starts))
            row_indices = row_indices[run_starts]
            yield (
                *batch.select(ROW_KEY).take(row_indices).columns,
                anchors[run_starts].view(np.int64),
                digests[run_starts].view(np.int64),
                starts[run_starts] - offsets[row_indices],
                starts[run_starts + run_lengths - 1] - offsets[row_indices],
                (ends - starts)[run_starts],
                run_lengths * batch["copies"].to_numpy()[row_indices],
            )

    key_schema = "key_id long, key_hash long, anchor long, digest long"
    return map_partitions(
        corpus,
        split_segments,
        f"{key_schema}, place int, last_place int, length int, copies long",
    )


def _compute_segment_bounds(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, end and anchor. Every text must be at least one window long."""
    change_points = []
    anchors = []
    last_min_position = -1
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        chunk = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1]
        words = np.ndarray(
            len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=(1,)
        ).copy()
        hashes = mix_hashes(
            _widen_rolling_aggregate(
                mix_hashes(words),
                _WORD_BYTES,
                ngram_size,
                lambda left, right: mix_hashes(left) + right,
            )
        )

        # Pack the position into the low bits so that the minimum identifies the leftmost lowest-hash n-gram.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_positions = (
            _widen_rolling_aggregate(
                packed, 1, window_size - ngram_size + 1, np.minimum
            )
            & _POSITION_MASK
        ).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(min_positions, prepend=last_min_position - batch_start)
        )
        change_points.append(batch_start + change_indices)
        anchors.append(hashes[min_positions[change_indices]])
        last_min_position = batch_start + min_positions[-1]

    change_points = np.concatenate(change_points)
    window_ends = offsets[1:] - window_size + 1
    bounds = np.sort(np.concatenate([change_points, offsets[:-1], window_ends]))
    bounds = bounds[mark_run_starts(bounds)]
    row_indices = np.searchsorted(offsets, bounds, "right") - 1
    valid_indices = np.flatnonzero(bounds < window_ends[row_indices])
    segment_anchors = np.concatenate(anchors)[
        np.searchsorted(change_points, bounds[valid_indices], "right") - 1
    ]
    return (
        row_indices[valid_indices],
        bounds[valid_indices],
        bounds[valid_indices + 1] + window_size - 1,
        segment_anchors,
    )


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend a rolling aggregate from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _deduplicate_segments(segments: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its total `copies` and the `data` of one occurrence."""

    def extract_segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            anchors, digests, copies, positions, lengths = (
                batch["wanted"].flatten().flatten()
            )
            starts = (
                offsets[offsets_to_parent_indices(batch["wanted"].offsets.to_numpy())]
                + positions.to_numpy()
            )
            text, bounds = data.tobytes(), zip(
                starts.tolist(), (starts + lengths.to_numpy()).tolist(), strict=True
            )
            yield anchors, digests, pa.array(
                [text[start:end] for start, end in bounds]
            ), copies

    first_occurrence = F.min(struct(*ROW_KEY, "place", "length")).alias("source")
    segment_counts = (
        segments.groupBy(SEGMENT_KEY)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select("*", "source.*")
    )
    segment_refs = collect_list(
        struct(*SEGMENT_KEY, "copies", "place", "length")
    ).alias("wanted")
    source_docs = corpus.drop("copies").join(
        aggregate_per_key(segment_counts, ROW_KEY, segment_refs).hint("merge"), ROW_KEY
    )
    return map_partitions(
        source_docs.dropDuplicates(ROW_KEY),
        extract_segment_bytes,
        "anchor long, digest long, data binary, copies long",
    )


def _find_segment_spans(segments: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Find repeated spans in distinct segments with one suffix array per shard. Shards never split an anchor."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, anchor_offsets in align_batches_to_groups(batches, "anchor"):
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["data"]).to_numpy()
            )[anchor_offsets]
            for start, end in iter_batch_ranges(byte_offsets, config.shard_bytes):
                shard = batch[anchor_offsets[start] : anchor_offsets[end]]
                segment_indices, starts, ends = _find_shard_spans(
                    shard["data"], shard["copies"].to_numpy(), config.min_bytes
                )
                yield *shard.select(SEGMENT_KEY).take(
                    segment_indices
                ).columns, starts, ends

    partitioned_df = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        partitioned_df, search_shards, "anchor long, digest long, start int, end int"
    )


def _find_shard_spans(
    segments: pa.Array, copies: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of repeated windows.

    Suffixes that begin with the same window are adjacent in the suffix array. The window is repeated
    if the copy counts of their segments sum to more than one.
    """
    data, offsets = flatten_bytes(segments)
    data = np.insert(data, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    suffixes = build_suffix_array(data)
    matches_previous = (compute_permuted_lcp(data, suffixes) >= window_size).take(
        suffixes
    )
    is_repeated = np.repeat(copies > 1, np.diff(offsets))
    is_repeated[suffixes.compress(matches_previous | np.roll(matches_previous, -1))] = (
        True
    )

    # Exclude each segment's trailing suffixes, which hit the separator before completing a window.
    sizes = np.column_stack(
        [np.diff(offsets) - window_size, np.full(len(copies), window_size)]
    )
    is_repeated &= np.repeat(np.tile([True, False], len(copies)), sizes.ravel())
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        segment_indices,
        starts - offsets[segment_indices],
        ends + window_size - 1 - offsets[segment_indices],
    )


def _remove_spans(data: Column, *, whole_characters: bool) -> Column:
    """Return a struct of the merged `spans` and remaining bytes (`kept`). Texts without spans are not sent to Python."""

    def remove_from_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
        max_ends = np.maximum.accumulate(ends)
        has_gap = starts[1:] > max_ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
        parts = [
            text[start:end]
            for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return {"spans": list(zip(starts, ends, strict=True)), "kept": b"".join(parts)}

    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})

    @arrow_udf("spans array<struct<start long, end long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            (
                remove_from_text(
                    text.as_py(), *map(np.asarray, row_spans.values.flatten())
                )
                if row_spans.is_valid
                else None
            )
            for text, row_spans in zip(texts, spans, strict=True)
        )
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    return remove_spans_udf(when(col("spans").isNotNull(), data), sort_array("spans"))
