"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and each pair of centroids defines a cell. A query probes cells
in order of summed distance until it has enough candidates, which are then reranked by exact distance. Cells are
range-partitioned into shards of bounded size, so a skewed cell is spread over several shards.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    collect_list,
    desc,
    exists,
    forall,
    row_number,
    size,
    xxhash64,
)

from tapewatch.functions.numeric import finite_or_null
from tapewatch.llm.ragged import find_group_starts, lengths_to_offsets, concat_ranges
from tapewatch.llm.sampling import bounded_sample
from tapewatch.session import get_shuffle_partitions
from tapewatch.workspace import materialize_to_parquet

ENTRIES_PER_CELL = 8
# These limits bound the broadcast size (one offset per centroid pair) and per-task memory.
MAX_CENTROIDS = 1024
MIN_SHARD_ENTRIES, MAX_SHARD_ENTRIES = 128, 50_000
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


class CellLayout(NamedTuple):
    """The codebooks of both subvectors and the offset of each cell's first entry."""

    codebooks: tuple[np.ndarray, np.ndarray]
    offsets: np.ndarray

    def distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each subvector to its centroids, up to an additive constant."""
        return [
            _centroid_distances(half, codebook)[0]
            for half, codebook in zip(_split_subvectors(vector[None]), self.codebooks)
        ]

    def nearest(self, vector: np.ndarray, budget: int) -> np.ndarray:
        """Return non-empty cells in order of summed distance, stopping once they cover ``budget`` entries."""
        row_dists, col_dists = self.distances(vector)
        rows = (row_dists.argsort() * len(col_dists)).tolist()
        columns = col_dists.argsort().tolist()
        row_dists = sorted(row_dists.tolist())
        col_dists = sorted(col_dists.tolist())
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        visited = []
        get_offset = self.offsets.item
        while heap and budget > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] + columns[column]
            if cell_size := get_offset(cell + 1) - get_offset(cell):
                visited.append(cell)
                budget -= cell_size
            if column + 1 < len(col_dists):
                heapq.heappush(
                    heap, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[row + 1] + col_dists[0], row + 1, 0))
        return np.array(visited, np.int64)


class MultiIndex(NamedTuple):
    """Materialized index ``entries`` (``vec_id``, ``embedding``, ``cell``) and their cell layout."""

    entries: DataFrame
    cells: CellLayout
    dimension: int


def build_index(
    vectors: DataFrame, max_sample: int = 20_000, seed: int = 0
) -> MultiIndex:
    """Index every valid ``embedding`` by ``vec_id``, fitting the centroids on at most ``max_sample`` rows.

    A row is dropped if its id is null, or if its vector is null, all zeros, has a null or non-finite component
    or differs from the most common dimension. Rows are deduplicated by id, keeping the minimum vector. Other
    columns are ignored. Searching an empty index returns no results.
    """
    valid = _filter_valid_vectors(vectors)
    length_counts = valid.groupBy(size("embedding").alias("length")).count()
    dimension, num_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid = valid.filter(size("embedding") == dimension)
    sample = (
        bounded_sample(valid, max_sample, "vec_id", "embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _to_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension))
    num_centroids = min(
        math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    codebooks = tuple(
        _fit_kmeans(half, num_centroids, np.random.default_rng(seed))
        for half in _split_subvectors(sample)
    )

    @arrow_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        subspaces = zip(_split_subvectors(_to_matrix(embeddings, dimension)), codebooks)
        first_code, second_code = (
            _centroid_distances(half, codebook).argmin(axis=1)
            for half, codebook in subspaces
        )
        return pa.array(first_code * num_centroids + second_code)

    entries = materialize_to_parquet(
        _deduplicate_by_id(valid).withColumn("cell", assign_cell("embedding")),
        "entries",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        entries, CellLayout(codebooks, lengths_to_offsets(cell_sizes)), dimension
    )


def estimate_search_budget(
    index: MultiIndex, k: int = 10, recall: float = 0.98, num_queries: int = 200
) -> int:
    """Estimate how many candidates a query must scan to reach the target mean ``recall`` at ``k``.

    The budget is data-dependent, so it is measured with a brute-force search for ``num_queries`` sampled entries.
    """
    sample = bounded_sample(index.entries, num_queries, "vec_id").toArrow()
    queries = dict(
        zip(
            sample["vec_id"].to_pylist(),
            _to_matrix(sample["embedding"].combine_chunks(), index.dimension),
        )
    )
    ground_truth = _select_top_k(
        index.entries.mapInArrow(
            partial(_brute_force_search, queries, index.dimension, k),
            _CANDIDATES_SCHEMA,
        ),
        k,
    )
    cell_sizes = np.diff(index.cells.offsets)
    required_budgets = [0]
    for query_id, cells in (
        ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
    ):
        cell_dists = np.add.outer(*index.cells.distances(queries[query_id])).ravel()
        required_budgets += [
            cell_sizes[cell_dists <= cell_dists[cell]].sum() for cell in cells
        ]
    return int(np.quantile(required_budgets, recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, budget: int, k: int = 10
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours among at least ``budget`` candidates, excluding its own id.

    Queries have the same columns and validity rules as the indexed rows. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``. Ties are broken by the smaller id.
    """
    spark = queries.sparkSession
    num_entries = int(index.cells.offsets[-1])
    num_partitions = get_shuffle_partitions(spark)
    shard_size = min(
        max(math.ceil(num_entries / num_partitions), MIN_SHARD_ENTRIES),
        MAX_SHARD_ENTRIES,
    )
    cells = spark.sparkContext.broadcast(index.cells)

    @arrow_udf("int")
    def assign_shard(cell: pa.Array, salt: pa.Array) -> pa.Array:
        start, end = (cells.value.offsets[cell.to_numpy() + step] for step in (0, 1))
        return pa.array(
            (start + salt.to_numpy() % (end - start)) // shard_size, pa.int32()
        )

    queries = _deduplicate_by_id(
        _filter_valid_vectors(queries).filter(size("embedding") == index.dimension)
    )
    probes = queries.repartition(num_partitions).mapInArrow(
        partial(
            _generate_probes, cells, index.dimension, max(budget, k + 1), shard_size
        ),
        f"{queries.schema.toDDL()}, shard int, visits array<bigint>",
    )
    rows = index.entries.withColumn("shard", assign_shard("cell", xxhash64("vec_id")))
    rows = rows.unionByName(probes, allowMissingColumns=True).repartitionById(
        num_entries // shard_size + 1, "shard"
    )
    rows = rows.sortWithinPartitions(asc_nulls_last("cell"))
    candidates = rows.mapInArrow(
        partial(_rerank, index.dimension, k), _CANDIDATES_SCHEMA
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda component: finite_or_null(component).isNotNull()
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _generate_probes(
    cells: Broadcast,
    dimension: int,
    budget: int,
    shard_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed shard, listing the cells to scan in that shard."""
    offsets = cells.value.offsets
    for batch in batches:
        for row, vector in enumerate(_to_matrix(batch["embedding"], dimension)):
            probed_cells = np.sort(cells.value.nearest(vector, budget))
            first_shards = offsets[probed_cells] // shard_size
            shard_counts = (
                (offsets[probed_cells + 1] - 1) // shard_size - first_shards + 1
            )
            shards = concat_ranges(first_shards, shard_counts)
            starts = find_group_starts(shards)
            cell_lists = pa.ListArray.from_arrays(
                np.append(starts, len(shards)), np.repeat(probed_cells, shard_counts)
            )
            probes = batch.take(np.full(len(starts), row)).append_column(
                "shard", pa.array(shards[starts], pa.int32())
            )
            yield probes.append_column("visits", cell_lists)


def _rerank(
    dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one shard's entries, then stream its probes against them. Entries must come first, sorted by cell."""
    buffered, shard = [], None
    for batch in batches:
        num_entries = len(batch) - batch["cell"].null_count
        if shard is None:
            buffered.append(batch[:num_entries])
        if probes := batch[num_entries:]:
            shard = shard or _Entries.of(pa.concat_batches(buffered), dimension)
            queries = zip(
                probes["vec_id"].to_pylist(),
                _to_matrix(probes["embedding"], dimension),
                probes["visits"],
            )
            candidates = [
                shard.within(cells.values.to_numpy()).closest(query_id, vector, k)
                for query_id, vector, cells in queries
            ]
            yield _to_record_batch(candidates)


def _brute_force_search(
    queries: dict[int, np.ndarray],
    dimension: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _Entries.of(batch, dimension)
        yield _to_record_batch(
            [
                entries.closest(query_id, vector, k)
                for query_id, vector in queries.items()
            ]
        )


class _Entries(NamedTuple):
    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimension: int) -> "_Entries":
        return cls(
            batch["vec_id"].to_numpy(),
            batch["cell"].to_numpy(),
            _to_matrix(batch["embedding"], dimension),
        )

    def within(self, cells: np.ndarray) -> "_Entries":
        starts = self.cells.searchsorted(cells)
        rows = concat_ranges(
            starts, self.cells.searchsorted(cells, side="right") - starts
        )
        return self._make(column[rows] for column in self)

    def closest(
        self, query_id: int, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        diffs = self.vectors - vector
        scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        threshold = np.partition(scores, k)[k] if len(scores) > k else np.inf
        rows = np.flatnonzero((scores <= threshold) & (self.ids != query_id))
        rows = rows[np.lexsort((self.ids[rows], scores[rows]))[:k]]
        return (
            np.full(len(rows), query_id),
            self.ids[rows],
            scores[rows],
            self.cells[rows],
        )


def _to_record_batch(candidates: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(col) for col in zip(*candidates)],
        ["query_id", "vec_id", "score", "cell"],
    )


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray,
    num_centroids: int,
    rng: np.random.Generator,
    iterations: int = 12,
) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centroids = distinct[
        rng.choice(len(distinct), num_centroids, replace=len(distinct) < num_centroids)
    ]
    for _ in range(iterations):
        labels = _centroid_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(labels, minlength=num_centroids)
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(labels, values, num_centroids)[sizes > 0] / sizes[sizes > 0]
            )
    return centroids
