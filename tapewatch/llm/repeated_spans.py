"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine. Instead, texts are split into overlapping fragments
and partitioned by anchor, so that identical windows land in the same shard, and suffix arrays are built on the shards.
Hashes are only used for partitioning. Window equality is checked by comparing bytes.

* An anchor that occurs only once has no duplicates, so its fragment is never shuffled.
* A skewed anchor is salted across several shards. The windows that remain in each go through another pass, with
  the whole window as the anchor, until no shard needs to be split.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tapewatch.functions.columns import fill_null
from tapewatch.llm.anchors import find_anchor_runs
from tapewatch.llm.ragged import (
    find_group_starts,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from tapewatch.llm.suffix_array import build_lcp_array, build_suffix_array
from tapewatch.workspace import materialize_to_parquet

_ANCHOR_RUNS_SCHEMA = "doc_id bigint, origin bigint, start bigint, windows bigint, anchor bigint, occurrences bigint"
# Each row is either a duplicate span (``end`` is set) or an unresolved fragment (``bytes`` is set).
_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint, bytes binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, text string"


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, shard_fragments: int = 2000
) -> DataFrame:
    """Remove every ``window``-byte substring of the UTF-8 text that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches never cross documents and are evaluated
    against the original input. Each document gets ``n_bytes``, the maximal ``removed`` byte spans, the ``kept``
    bytes, and those bytes decoded as ``text``, dropping any partially removed character.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null ``doc_id`` are
    dropped; rows that share an id are treated as one document with the maximum text. Other columns are ignored.
    ``shard_fragments`` is the fragment count above which a shard is split, and does not affect the result.
    """
    if window < 1 or shard_fragments < 8:
        raise ValueError("window must be at least 1 and shard_fragments at least 8")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        lit(0).cast("bigint").alias("origin"),
        fill_null("text", "").cast("binary").alias("bytes"),
    )
    passes = [_find_repeated_spans(texts, window, max(1, window // 3), shard_fragments)]
    while not (unresolved := passes[-1].filter("end IS NULL")).isEmpty():
        fragments = unresolved.select("doc_id", col("start").alias("origin"), "bytes")
        passes.append(_find_repeated_spans(fragments, window, window, shard_fragments))
    spans = reduce(DataFrame.union, passes).filter("end IS NOT NULL")
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    texts_with_spans = (
        texts.groupBy("doc_id")
        .agg(F.max("bytes").alias("bytes"))
        .join(spans, "doc_id", "left")
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_size: int, shard_fragments: int
) -> DataFrame:
    """Run one duplicate detection pass. Each row's ``bytes`` start at offset ``origin`` in its document."""
    eligible_texts = texts.filter(length("bytes") >= window)
    anchor_runs = eligible_texts.mapInArrow(
        partial(_generate_anchor_runs, window, anchor_size), _ANCHOR_RUNS_SCHEMA
    )
    num_shards = ceil(count("*") / shard_fragments).alias("shards")
    anchors = anchor_runs.groupBy("anchor").agg(
        num_shards, F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = materialize_to_parquet(
        anchors.filter("occurrences > 1").drop("occurrences"), "anchors"
    )
    shard = F.hash("anchor", pmod(xxhash64("doc_id", "origin", "start"), "shards"))
    slice_spec = struct(
        "start", "windows", shard.alias("shard"), (col("shards") > 1).alias("is_split")
    )
    # A single struct key lets the groupBy and join on texts share one shuffle, even when the origin is constant.
    join_key = struct("doc_id", "origin").alias("key")
    slice_specs = (
        anchor_runs.join(repeated_anchors, "anchor")
        .select(join_key, slice_spec.alias("cut"))
        .repartition("key")
    )
    slice_specs = materialize_to_parquet(
        slice_specs.groupBy("key").agg(collect_list("cut").alias("cuts")), "cuts"
    )
    fragments = (
        texts.groupBy(join_key.cast(slice_specs.schema["key"].dataType).alias("key"))
        .agg(F.max("bytes").alias("bytes"))
        .join(slice_specs, "key")
        .select("key.*", "bytes", inline("cuts"))
        .withColumn(
            "bytes", substring("bytes", col("start") + 1, col("windows") + window - 1)
        )
        .select(
            "shard",
            "is_split",
            "doc_id",
            (col("origin") + col("start")).alias("start"),
            "bytes",
        )
    )
    sharded = fragments.repartition("shard").sortWithinPartitions("shard")
    return materialize_to_parquet(
        sharded.mapInArrow(partial(_find_duplicate_windows, window), _MATCHES_SCHEMA),
        "repeats",
    )


def _generate_anchor_runs(
    window: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = find_anchor_runs(
            *flatten_binary_column(batch["bytes"]), window, anchor_size
        )._asdict()
        rows = runs.pop("text")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "origin": batch["origin"].take(rows),
                **runs,
            }
        )


def _find_duplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the windows that duplicate an earlier window within each batch of complete shards."""
    for batch in rebatch_by_group(batches, "shard"):
        # Dictionary-encode the fragments so that duplicates share their suffix array entries.
        encoded = batch["bytes"].dictionary_encode()
        data, offsets = flatten_binary_column(encoded.dictionary)
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        codes = encoded.indices.to_numpy()
        group_ids = _assign_window_group_ids(
            data, concat_ranges(offsets[:-1], window_counts), window
        )[concat_ranges(offsets[codes], window_counts[codes])]

        row = np.repeat(np.arange(len(batch)), window_counts[codes])
        start = concat_ranges(batch["start"].to_numpy(), window_counts[codes])
        position = (
            np.unique(batch["doc_id"].to_numpy(), return_inverse=True)[1][row] << 32
            | start
        )
        first_position = np.full(len(data) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first_position, group_ids, position)
        is_duplicate = position > first_position[group_ids]

        run_starts = find_group_starts(row, is_duplicate)
        lengths = np.diff(run_starts, append=len(row)) + window - 1
        row = row[run_starts]
        start = start[run_starts]
        is_duplicate = is_duplicate[run_starts]
        ends = (start + lengths)[is_duplicate]
        yield _to_matches_batch(
            batch["doc_id"].take(row[is_duplicate]),
            start[is_duplicate],
            ends,
            pa.nulls(len(ends), pa.binary()),
        )

        is_unresolved = (
            ~is_duplicate & batch["is_split"].to_numpy(zero_copy_only=False)[row]
        )
        row, start, lengths = (
            row[is_unresolved],
            start[is_unresolved],
            lengths[is_unresolved],
        )
        data_starts = offsets[codes[row]] + start - batch["start"].to_numpy()[row]
        fragments = pa.array(
            [
                data[pos : pos + size].tobytes()
                for pos, size in zip(data_starts, lengths)
            ],
            pa.binary(),
        )
        yield _to_matches_batch(
            batch["doc_id"].take(row), start, pa.nulls(len(row), pa.int64()), fragments
        )


def _to_matches_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "start", "end", "bytes"])


def _assign_window_group_ids(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Assign each of ``starts`` an id shared only by identical windows, which are adjacent in the suffix array."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[is_start[suffixes]]
    group_ids = np.zeros(len(data), np.int64)
    group_ids[suffixes] = np.cumsum(build_lcp_array(data, suffixes, window) < window)
    return group_ids


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, start, end = _merge_spans(batch["spans"])
        offsets = lengths_to_offsets(np.bincount(row, minlength=len(batch)))
        texts, deduplicated = batch["bytes"].to_pylist(), []
        for text, first, last in zip(texts, offsets, offsets[1:]):
            retained_ranges = zip(
                [0, *end[first:last]], [*start[first:last], len(text)]
            )
            deduplicated.append(
                b"".join(text[left:right] for left, right in retained_ranges)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
                ),
                "kept": deduplicated,
                "text": [text.decode(errors="ignore") for text in deduplicated],
            }
        )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return their row indices, starts and ends."""
    row_bits = spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_bits | endpoints.to_numpy())
        for endpoints in spans.flatten().flatten()
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return (
        starts[is_boundary[:-1]] >> 32,
        starts[is_boundary[:-1]] & 2**32 - 1,
        ends[is_boundary[1:]] & 2**32 - 1,
    )
