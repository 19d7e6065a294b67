"""Tests for source mixing against hand-computed targets and iterative proportional fitting."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tapewatch.llm import mixing
from tapewatch.llm.queries import source_mix, build_source_mix_plan
from tests.llm.corpus import make_documents, write_corpus
from tests.support import assert_rows_equal, make_dataframe


def assert_sources_meet_their_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_excess_from_capped_targets_is_redistributed(spark, tmp_path):
    # In code point order the weights are Z 1, a 2, é 3, Ａ 1, 😀 2 and null 3.
    sizes_by_source = {
        "Z": [10] * 90,
        "a": [10],
        "é": [0, 0],
        "Ａ": [20, 20],
        "😀": [7] * 10,
        None: [3] * 60,
    }
    docs = [
        {"text": "w " * size or None, "source": source}
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, **doc} for doc_id, doc in enumerate(docs)],
    )
    rows = source_mix(spark, data_dir).collect()
    expected_targets = {"Z": 300, "a": 30, "é": 0, "Ａ": 120, "😀": 210, None: 540}
    assert len(rows) == len(docs) and {
        row.source: row.target for row in rows
    } == pytest.approx(expected_targets)
    assert_sources_meet_their_targets(rows)


def test_sample_documents_meet_source_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert_sources_meet_their_targets(rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )


def test_rates_for_two_marginals_match_iterative_proportional_fitting(spark):
    word_counts = np.array([[400.0, 200], [300, 500]])
    cells = [
        (0, source, lang, int(size))
        for (source, lang), size in np.ndenumerate(word_counts)
    ]
    targets = {
        "source": make_dataframe(
            spark, [(0, 900.0), (1, 300.0)], "source int, target double"
        ),
        "lang": make_dataframe(
            spark, [(0, 500.0), (1, 700.0)], "lang int, target double"
        ),
    }
    fitted_counts = word_counts.copy()
    for _ in range(100):
        fitted_counts *= [[900], [300]] / fitted_counts.sum(axis=1, keepdims=True)
        fitted_counts *= [500, 700] / fitted_counts.sum(axis=0)
    sizes_df = make_dataframe(
        spark, cells, "doc_id bigint, source int, lang int, size bigint"
    )
    rates = {
        tuple(row.cell): row.rate
        for row in mixing.fit_sampling_rates(
            sizes_df, targets, tolerance=1e-4
        ).collect()
    }
    assert rates == pytest.approx(
        dict(np.ndenumerate(fitted_counts / word_counts)), rel=1e-3
    )


def test_rates_for_zero_missing_and_infeasible_targets(spark):
    sizes_df = make_dataframe(
        spark,
        [(1, "none", 5), (2, "free", 5), (3, "far", 5)],
        "doc_id bigint, source string, size bigint",
    )
    targets_df = make_dataframe(
        spark,
        [("none", 0.0), ("far", 99.0), ("absent", 1.0)],
        "source string, target double",
    )
    rates_df = mixing.fit_sampling_rates(sizes_df, {"source": targets_df})
    assert_rows_equal(
        rates_df.select("cell.source", "rate"),
        [("none", 0.0), ("free", 1.0), ("far", 3.0)],
    )


def test_resampling_preserves_row_values_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (doc_id % 7), "en", "ab"[doc_id % 5 == 0])
        for doc_id in range(200)
    ]
    docs_df = make_documents(
        spark, [*rows, *rows[:9], (None, "no id", None, "b"), (500, None, None, None)]
    )
    _, plan = build_source_mix_plan(mixing.compute_document_sizes(docs_df, "source"))
    _, repartitioned_plan = build_source_mix_plan(
        mixing.compute_document_sizes(docs_df.repartition(7), "source")
    )
    copy_counts = Counter()
    for row in mixing.with_copy_counts(docs_df, plan).collect():
        copy_counts[row.doc_id] += row.copies
    resampled_rows = mixing.resample_documents(docs_df, repartitioned_plan).collect()
    assert Counter(row.doc_id for row in resampled_rows) == copy_counts
    assert set(resampled_rows) <= set(docs_df.collect())
