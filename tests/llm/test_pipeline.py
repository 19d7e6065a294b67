"""Tests for each pipeline stage in sequence and for every query on empty tables. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tapewatch.llm import queries
from tapewatch.workspace import materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    write_corpus,
)

QUERIES = [
    queries.page_text,
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.site_informed_quality,
    queries.secret_spans,
    queries.near_duplicates,
    queries.source_mix,
    queries.nearest_neighbours,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (
            100 + n,
            generate_text(n, 300),
            "en",
            ["big", "big", "big", "small", None][n % 5],
        )
        for n in range(100)
    ]
    pii_doc = (
        200,
        f"{generate_text(200)} ann@example.org {generate_text(201)}",
        None,
        "small",
    )
    low_quality_docs = [
        (300 + n, generate_text(300 + n, 300).replace(" ", "$$$ "), "en", "big")
        for n in range(10)
    ]
    duplicate_docs = [
        (400, clean_docs[0][1].replace(" ", "  ")),
        (None, clean_docs[1][1]),
        clean_docs[2],
    ]
    long_doc = (500, generate_text(500, 6000), "en", None)
    data_dir = write_corpus(
        tmp_path, labels=[(row[0], 1, 0) for row in clean_docs[::2]]
    )
    docs_df = make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *clean_docs,
            pii_doc,
            *low_quality_docs,
            *duplicate_docs,
            long_doc,
        ],
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    accepted, deduplicated, masked, mixed, packed = stage_outputs

    def count_doc_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_doc_ids(accepted) == count_doc_ids(
        [*clean_docs, pii_doc, *duplicate_docs, long_doc]
    )
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(masked)
        == count_doc_ids([*clean_docs, pii_doc, long_doc])
    )
    expected_texts = {row[0]: row[1] for row in [*clean_docs, long_doc]} | {
        200: pii_doc[1].replace("ann@example.org", "[EMAIL]")
    }
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in masked + mixed
    )
    total_words = sum(len(row.text.split()) for row in masked)
    for source, share, tolerance in [
        ("big", 1 / 6, 151),
        ("small", 2 / 6, 151),
        (None, 3 / 6, 3001),
    ]:
        assert (
            abs(
                sum(len(row.text.split()) for row in mixed if row.source == source)
                - share * total_words
            )
            <= tolerance
        )
    assert count_doc_ids(row for row in packed if row.piece == 0) == count_doc_ids(
        mixed
    )
    assert max(row.offset + row.length for row in packed) == 4096
