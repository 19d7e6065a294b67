"""Tests for approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tapewatch.llm import multi_index
from tapewatch.llm.queries import nearest_neighbours
from tapewatch.llm.ragged import lengths_to_offsets
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import assert_rows_equal, make_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbours(vectors, query_ids):
    for query_id in query_ids:
        distances = [
            (float(np.linalg.norm(np.subtract(vectors[query_id], vector))), id_)
            for id_, vector in vectors.items()
        ]
        for rank, (distance, vec_id) in enumerate(
            sorted(pair for pair in distances if pair[1] != query_id)[:10], 1
        ):
            yield query_id, rank, vec_id, distance


def test_cells_are_probed_by_summed_distance_until_budget_is_reached():
    rng = np.random.default_rng(0)
    codebooks = rng.normal(size=(2, 6, 2))
    cell_sizes = rng.integers(3, size=36)
    vector = rng.normal(size=4)
    distances = np.add.outer(
        *[
            ((codebook - subvector) ** 2).sum(axis=1)
            for codebook, subvector in zip(codebooks, vector.reshape(2, 2))
        ]
    )
    expected = [cell for cell in distances.ravel().argsort() if cell_sizes[cell]]
    layout = multi_index.CellLayout(tuple(codebooks), lengths_to_offsets(cell_sizes))
    assert layout.nearest(vector, 1000).tolist() == expected
    assert (
        layout.nearest(vector, 9).tolist()
        == expected[: np.cumsum(cell_sizes[expected]).searchsorted(9) + 1]
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    expected = {
        (q, v): score
        for q, _, v, score in reference_neighbours(
            vectors, [id_ for id_ in vectors if id_ % 100 == 0]
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get(pair) == pytest.approx(score, rel=1e-12)
        for pair, score in expected.items()
    ) >= 0.9 * len(expected)


def test_clustered_vectors_reach_high_recall_with_small_budget(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=4000)] + rng.normal(
        0, 0.2, (4000, 16)
    )
    vectors_df = make_dataframe(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = multi_index.build_index(vectors_df)
    budget = multi_index.estimate_search_budget(index)
    actual = (
        multi_index.search(index, vectors_df.filter("vec_id < 30"), budget)
        .select("query_id", "vec_id")
        .collect()
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_neighbours(
            dict(enumerate(points)), range(30)
        )
    }
    assert budget < 400 and len(expected & set(map(tuple, actual))) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("count", [1, 4, 900])
def test_full_budget_search_is_exact_with_ties_skew_and_invalid_rows(spark, count):
    rng = np.random.default_rng(0)
    valid_vectors = {
        n: [1.0, 2.0, 3.0] if n % 2 else rng.integers(1, 5, 3).astype(float).tolist()
        for n in range(count)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [np.nan, 1.0, 1.0],
        [1.0, 1.0, np.inf],
        [1.0] * 4,
    ]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, -10),
    ]
    vectors_df = with_conflicting_columns(make_dataframe(spark, rows, VECTOR_SCHEMA))
    result_df = multi_index.search(
        multi_index.build_index(vectors_df),
        vectors_df.filter("vec_id < 6"),
        budget=count,
    )
    assert_rows_equal(
        result_df, reference_neighbours(valid_vectors, range(min(count, 6)))
    )
