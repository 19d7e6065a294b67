"""Tests comparing graph operators and tiled correlation with brute-force results."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr

from tapewatch import workspace
from tapewatch.functions.epoch import DAY
from tapewatch.operators import comovement
from tapewatch.operators.graphs import compute_pagerank, with_connected_components
from tapewatch.session import using_defaults
from tests.support import assert_rows_equal, make_dataframe


@pytest.mark.parametrize("locality", ["0", "hash(a, b)"])
def test_connected_components_of_chain_star_self_loop_and_isolated_node(
    spark, locality
):
    node_ids = [f"n{i}" for i in range(700)]
    random.Random(1).shuffle(node_ids)
    chain = node_ids[:500]
    star = node_ids[500:698]
    self_loop_node = node_ids[698]
    isolated_node = node_ids[699]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star[1:]] * 2,
        (self_loop_node, self_loop_node),
    ]
    nodes_df = make_dataframe(
        spark, [(node_id,) for node_id in node_ids], "node string"
    )
    components_df = with_connected_components(
        nodes_df, make_dataframe(spark, edges, "a string, b string"), expr(locality)
    )
    actual = [
        sorted(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(actual) == sorted(
        [sorted(chain), sorted(star), [self_loop_node], [isolated_node]]
    )


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    nodes_df = spark.range(20).toDF("node")
    edges_df = spark.range(19).selectExpr("id AS a", "id + 1 AS b")
    # One edge per Arrow batch prevents local contraction, simulating a chain scattered across a large graph.
    with using_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = with_connected_components(nodes_df, edges_df)
    assert_rows_equal(components_df, [(node, 0) for node in range(20)])
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 64
    )


def test_graph_above_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    edges_df = spark.range(3).selectExpr("id AS a", "id + 1 AS b")
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.maxBroadcastTableSize": "1",
    }
    with using_defaults(spark, spark_conf):
        assert_rows_equal(
            with_connected_components(spark.range(4).toDF("node"), edges_df),
            [(node, 0) for node in range(4)],
        )


def test_pagerank_matches_stationary_distribution(spark):
    node_ids = "abcdefg"
    edges = [
        ("a", "b", 1.0),
        ("b", "c", 0.5),
        ("c", "d", 0.7),
        ("a", "c", 0.9),
        ("e", "f", 0.6),
    ]
    weights = np.zeros((7, 7))
    for a, b, weight in edges:
        weights[node_ids.index(a), node_ids.index(b)] = weights[
            node_ids.index(b), node_ids.index(a)
        ] = weight
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 / 7 if row.any() else np.full(7, 1 / 7)
            for row in weights
        ]
    )
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 500)[0]
    nodes_df = make_dataframe(
        spark, [(node_id,) for node_id in node_ids], "node string"
    )
    result_df = compute_pagerank(
        nodes_df,
        make_dataframe(spark, edges, "a string, b string, weight double"),
        damping=0.85,
    )
    assert_rows_equal(
        result_df,
        zip(
            node_ids,
            np.count_nonzero(weights, axis=1).tolist(),
            stationary_distribution.tolist(),
        ),
    )


def test_correlations_cover_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(comovement, "TILE_SYMBOLS", 3)
    rng = np.random.default_rng(1)
    returns_pdf = pd.DataFrame(
        rng.normal(size=(70, 11)), columns=list("ABCDEFGHIJK")
    ).mask(rng.random((70, 11)) < 0.3)
    rows = [
        (symbol, day * DAY, value)
        for (day, symbol), value in returns_pdf.stack().dropna().items()
    ]
    result_df = comovement.compute_pairwise_correlations(
        make_dataframe(spark, rows, "symbol string, start bigint, log_return double")
    )
    pairs = combinations(returns_pdf.columns, 2)
    assert_rows_equal(
        result_df,
        [
            (
                a,
                b,
                len(returns_pdf[[a, b]].dropna()),
                float(returns_pdf[a].corr(returns_pdf[b])),
            )
            for a, b in pairs
        ],
    )
