"""Tests for quality classifier accuracy on held-out labels and for site-level score pooling."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tapewatch.llm.queries import read_corpus_table
from tapewatch.llm.site_quality import (
    fit_classifier,
    score_documents,
    parse_host_and_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, make_documents, generate_text
from tests.support import assert_rows_equal, make_dataframe


class StubLogOddsClassifier:
    """Stub classifier that casts the text column to a double and returns it as the log odds."""

    prior_log_odds = 0.0

    def log_odds(self, text_col):
        return col(text_col).cast("double")


def test_held_out_accuracy(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scored_df = score_documents(
        docs_df,
        fit_classifier(docs_df, labels_df.filter("doc_id % 2 = 0")),
        "source",
        "lang",
    )
    held_out_rows = (
        scored_df.drop("quality")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in held_out_rows]) >= 0.97


def test_site_prior_resolves_ambiguous_documents_and_is_weaker_for_sparse_sites(spark):
    rng = np.random.default_rng(0)
    positive_rates = {
        ("good", "a"): 0.9,
        ("good", "b"): 0.9,
        ("good", "spam"): 0.3,
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.1,
    }
    rows = [
        (0, "4" if rng.random() < rate else "-4", path, host)
        for (host, path), rate in [*positive_rates.items()] * 200
    ]
    ambiguous_doc_sites = [
        ("a", "good"),
        ("new", "good"),
        ("spam", "good"),
        ("a", "bad"),
        ("a", "sparse"),
        ("a", "unknown"),
    ]
    rows += [
        (0, "-4", "a", "sparse"),
        (9, "8", "a", "bad"),
        *[(n, "0", *site) for n, site in enumerate(ambiguous_doc_sites, 1)],
    ]
    scored_rows = score_documents(
        make_documents(spark, rows), StubLogOddsClassifier(), "source", "lang"
    ).collect()
    quality_by_id = {row.doc_id: row.quality for row in scored_rows}
    (
        good_path_score,
        new_path_score,
        spam_path_score,
        bad_host_score,
        sparse_host_score,
        new_host_score,
    ) = map(quality_by_id.get, range(1, 7))
    assert new_host_score == pytest.approx(
        np.mean([row.text_quality for row in scored_rows])
    )
    assert (
        bad_host_score
        < sparse_host_score
        < new_host_score
        < new_path_score
        < good_path_score
    )
    assert spam_path_score < 0.5 < quality_by_id[9]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(20, 1, 0)],
        [(20, 1, 0), (20, 0, 0), (0, 0, None), (3, None, 0), (None, 1, 0)],
    ],
)
def test_handles_edge_case_documents_and_labels(spark, labels):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1), "en", None),
        *[(20, generate_text(2, 50_000), None, "s")] * 2,
    ]
    docs_df = make_documents(spark, rows)
    scored_df = score_documents(
        docs_df,
        fit_classifier(docs_df, make_dataframe(spark, labels, SCHEMAS["labels"])),
        "source",
        "lang",
    )
    assert_rows_equal(
        scored_df.filter("quality BETWEEN 0 AND 1").select("doc_id"),
        [row[:1] for row in rows],
    )
    assert_rows_equal(
        scored_df.filter("doc_id < 3").select("quality", "kept"), [(0.0, False)] * 3
    )


def test_parses_host_and_path_from_urls(spark):
    urls_df = make_dataframe(
        spark,
        [
            ("https://WWW.Example.org/en/a?x",),
            ("http://example.org/a",),
            ("::",),
            (None,),
        ],
        "u string",
    )
    assert_rows_equal(
        urls_df.select(*parse_host_and_path("u")),
        [("example.org", "en"), ("example.org", ""), (None, None), (None, None)],
    )
