"""Near-duplicate detection by SimHash (Charikar, 2002), with deletion-variant signatures (Zhang et al., 2013).

If two fingerprints are within Hamming distance d and are split into d // 2 + 1 segments, some segment differs
in at most one bit. Masking that bit makes the segments equal, so an equi-join finds them. The join runs on
distinct segment values, and at most two values share a variant, so there are no hot join keys.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tapewatch.functions.columns import ColumnOrName, fill_null
from tapewatch.operators.graphs import compute_spanning_edges, with_connected_components
from tapewatch.workspace import (
    prepare_lookup_side,
    prepare_shuffle_side,
    materialize_to_parquet,
)

HASH_SEED = 42
_HASHES_AT_ONCE = 2**16 - 1


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the text's shingles.

    ASCII letters are lowercased. Text with too few words forms a single shingle; text with none has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_simhash_bits(text.as_py().lower().split(), shingle_words)
            for text in texts
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return compute_fingerprints(fill_null(text, "").cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and grouping is
    transitive. Null and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows are
    all returned. ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    ``block_size`` limits how many fingerprints are verified together and does not affect the result.
    """
    fingerprints = materialize_to_parquet(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    representatives = prepare_shuffle_side(
        _find_component_representatives(
            fingerprints, col("doc_id"), max_distance, block_size
        )
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group, choosing the smallest ``doc_id``.

    Rows are materialized with a surrogate key, because duplicate or null IDs cannot identify a single row.
    """
    rank = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("number"),
    )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    ranked_docs = materialize_to_parquet(
        docs.select(struct("*").alias("row"), rank.alias("rank"), fingerprint_col),
        "documents",
    )
    representatives = prepare_shuffle_side(
        _find_component_representatives(
            ranked_docs, col("rank"), max_distance, block_size
        ).select("leader.number")
    )
    return ranked_docs.join(
        representatives,
        ranked_docs["rank.number"] == representatives["number"],
        "left_semi",
    ).select("row.*")


def _compute_simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _HASHES_AT_ONCE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _find_component_representatives(
    fingerprints: DataFrame, rank: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``rank`` in its component as ``leader``."""
    nodes = materialize_to_parquet(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(rank).alias("rank")
        ),
        "nodes",
    )
    members = materialize_to_parquet(
        with_connected_components(nodes, _build_edges(nodes, max_distance, block_size)),
        "members",
    )
    representatives = prepare_shuffle_side(
        materialize_to_parquet(
            members.groupBy("component").agg(F.min("rank").alias("leader")),
            "components",
        )
    )
    return materialize_to_parquet(
        members.join(representatives, "component").select(
            col("node").alias("fingerprint"), "leader"
        ),
        "leaders",
    )


def _build_edges(nodes: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Build edges (``a``, ``b``) that yield the same connected components as all near-duplicate pairs would."""
    node_segments = nodes.select(
        "node", inline(_split_fingerprint(max_distance // 2 + 1))
    )
    segment_counts = materialize_to_parquet(
        node_segments.groupBy("low", "high", "value").count(), "segments"
    )
    hot_segments = segment_counts.filter(col("count") > block_size).select(
        "low", "value", ceil(col("count") / block_size)
    )
    with_block_counts = node_segments.join(
        prepare_lookup_side(hot_segments.toDF("low", "value", "blocks")),
        ["low", "value"],
        "left",
    )
    block_id = pmod(xxhash64("node"), fill_null("blocks", 1)).alias("block")
    blocks = materialize_to_parquet(
        with_block_counts.groupBy("low", "value", block_id).agg(
            collect_list("node").alias("members")
        ),
        "blocks",
    )

    exact_matches = segment_counts.filter("count > 1").select(
        "low", "value", col("value").alias("other_value")
    )
    block_pairs = (
        exact_matches.union(_find_one_bit_pairs(segment_counts))
        .join(prepare_shuffle_side(blocks), ["low", "value"])
        .join(
            prepare_shuffle_side(
                blocks.toDF("low", "other_value", "other_block", "others")
            ),
            ["low", "other_value"],
        )
        .filter("value != other_value OR block <= other_block")
        .repartition("low", "value", "block", "other_value", "other_block")
    )
    return block_pairs.select("members", "others").mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def _split_fingerprint(count: int) -> Column:
    """Split a fingerprint into ``count`` segments, each masked to bits ``low`` through ``high`` without shifting."""
    segments = []
    for low, end in pairwise(64 * index // count for index in range(count + 1)):
        mask = shiftleft(
            shiftrightunsigned(lit(-1).cast("bigint"), 64 - end + low), low
        )
        value = col("node").bitwiseAND(mask)
        segments.append(
            struct(
                lit(low).alias("low"), lit(end - 1).alias("high"), value.alias("value")
            )
        )
    return array(*segments)


def _find_one_bit_pairs(values: DataFrame) -> DataFrame:
    """Find segment values that differ in one bit by joining variants that mask a 0 with those that mask a 1."""
    variants = values.withColumn(
        "wildcard", explode(sequence("low", "high"))
    ).selectExpr(
        "low",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS hidden",
    )
    zeros, ones = (
        variants.filter(col("hidden") == bit).drop("hidden") for bit in (0, 1)
    )
    return zeros.join(
        prepare_shuffle_side(ones), ["variant", "wildcard", "low"]
    ).selectExpr(
        "low", "variant AS value", "variant | shiftleft(1L, wildcard) AS other_value"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by the Hamming distance between their full fingerprints.

    Each block pair emits at most one edge per member, regardless of how many fingerprint pairs match.
    """
    for batch in batches:
        edges = []
        for left_nodes, right_nodes in zip(batch["members"], batch["others"]):
            left_nodes = left_nodes.values.to_numpy()
            right_nodes = right_nodes.values.to_numpy()
            distances = np.bitwise_count(
                (left_nodes[:, None] ^ right_nodes).view(np.uint64)
            )
            left_indices, right_indices = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            pairs = left_nodes[left_indices], right_nodes[right_indices]
            edges.append(
                compute_spanning_edges(*pairs)
                if len(left_indices) > len(left_nodes) + len(right_nodes)
                else pairs
            )
        yield pa.record_batch(
            [np.concatenate(endpoints) for endpoints in zip(*edges)], ["a", "b"]
        )
