"""Connected components and PageRank for undirected graphs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    when,
)

from tapewatch.workspace import (
    checkpoint_df,
    prepare_lookup_side,
    prepare_shuffle_side,
    materialize_to_parquet,
)

STEPS_PER_CHECKPOINT = 6


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, partition_key: Column | None = None
) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the representative ``node`` of each connected component.

    ``edges`` has the columns ``a`` and ``b``. Edges are first co-located by ``partition_key``, if given, and
    contracted within each batch, which does most of the work when components rarely span keys. The rest are
    merged by alternating large-star and small-star steps (Kiveris et al., 2014), which need only a
    logarithmic number of iterations in practice, even on long chains.
    """
    if partition_key is not None:
        edges = (
            edges.withColumn("_locality", partition_key)
            .repartition("_locality")
            .sortWithinPartitions("_locality")
        )
    edge_list = edges.select("a", "b").toDF("node", "component")
    # A checkpoint would propagate its size estimate, which each iteration's joins raise to the fourth power, until
    # the estimate alone exhausts planning time and memory. Writing to Parquet resets it to the actual size.
    stars = materialize_to_parquet(
        edge_list.mapInPandas(_contract_edges, edge_list.schema).distinct(), "stars"
    )
    while not _has_converged(stars):
        stars = materialize_to_parquet(_small_star(_large_star(stars)), "stars")
    return nodes.join(prepare_shuffle_side(stars), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def compute_spanning_edges(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node of its component within the batch."""
    codes, node_ids = pd.factorize(np.concatenate([a, b]), sort=True)
    a, b = np.split(codes, 2)
    parent = np.arange(len(node_ids))
    while (parent[a] != parent[b]).any() or (parent[parent] != parent).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        parent = parent[parent]
    is_non_root = parent != np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[parent[is_non_root]]


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        node, component = compute_spanning_edges(
            batch["node"].to_numpy(), batch["component"].to_numpy()
        )
        yield pd.DataFrame({"node": node, "component": component})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("component", "node"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars, i.e. a node with a smaller neighbour has no other edge."""
    has_parent = bool_or(col("component") < col("node"))
    node_status = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("unsettled"))
    )
    return node_status.where("unsettled").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "component")).alias("least")
    )
    return prepare_shuffle_side(edges).join(prepare_lookup_side(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("component") > col("node")
    )
    return larger_neighbours.select("component", "least").toDF("node", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_min_neighbour(edges).select(
        explode(array("node", "component")), "least"
    )
    return (
        new_edges.toDF("node", "component")
        .where(col("node") != col("component"))
        .distinct()
    )


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s degree (``links``) and PageRank from edges ``a``, ``b`` with a positive ``weight``.

    Each iteration is one join and one aggregation, repeated until the relative error in every node's expected
    visits is within ``tolerance``. The transition matrix of an undirected graph has real eigenvalues, so
    Chebyshev acceleration applies (Golub and Varga, 1961) and cuts the iteration count by two thirds.
    """
    edges = checkpoint_df(edges.select("a", "b", "weight"))
    directed = edges.union(edges.select("b", "a", "weight")).toDF(
        "node", "target", "weight"
    )
    degrees = directed.groupBy("node").agg(
        count("*").alias("links"), F.sum("weight").alias("strength")
    )
    probs = directed.join(degrees, "node").select(
        "node", "target", damping * col("weight") / col("strength")
    )
    # Self-loops with a null share carry each node's state into the next iteration.
    transitions = checkpoint_df(
        probs.union(degrees.select("node", "node", lit(None))).toDF(
            "node", "target", "share"
        )
    )
    initial = lit(1 / (1 - damping))
    state = degrees.select(
        "node",
        initial.alias("visits"),
        initial.alias("earlier"),
        lit(1.0).alias("error"),
    )
    factors = _chebyshev_factors(damping)
    while not state.where(col("error") > tolerance).isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            state = _pagerank_step(state, transitions, next(factors))
        state = checkpoint_df(state)
    ranks = checkpoint_df(
        nodes.join(degrees.join(state, "node"), "node", "left").fillna(
            {"links": 0, "visits": 1.0}
        )
    )
    return ranks.select(
        "node",
        "links",
        (col("visits") / ranks.agg(F.sum("visits")).scalar()).alias("centrality"),
    )


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - spectral_radius**2 * factor / 4)
        yield factor


def _pagerank_step(
    state: DataFrame, transitions: DataFrame, factor: float
) -> DataFrame:
    rank, prev_rank = (
        F.max(when(col("share").isNull(), col(name))) for name in ("visits", "earlier")
    )
    new_rank = 1 + F.sum(col("visits") * col("share"))
    agg_exprs = (
        prev_rank + factor * (new_rank - prev_rank),
        rank,
        F.abs(1 - rank / new_rank),
    )
    return (
        transitions.join(state, "node")
        .groupBy("target")
        .agg(*agg_exprs)
        .toDF(*state.columns)
    )
