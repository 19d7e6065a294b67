"""Tests for quality rules against pure-Python reference metrics and held-out labels."""

import re
from collections import Counter

from tapewatch.llm.quality_rules import (
    QualityRule,
    fit_log_ratios,
    evaluate_quality,
    filter_accepted_documents,
)
from tapewatch.llm.queries import (
    quality_verdicts,
    read_corpus_table,
    read_trusted_doc_ids,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, read_rows
from tests.support import assert_rows_equal, make_dataframe


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_edge_case_documents_without_trusted_text(spark):
    half_repeated = " ".join(
        [*map(str, range(25)), *map(str, range(25)), *map(str, range(100, 150))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n\n \n \na b\na b\r\n#|<",
        half_repeated,
        half_repeated[:-4],
        generate_text(1, 60_000) * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2)),
        (50, generate_text(3)),
        (50, generate_text(3)),
    ]
    docs_df = make_documents(spark, rows)
    log_ratios = fit_log_ratios(docs_df, make_dataframe(spark, [], "doc_id bigint"))
    rule = QualityRule(min_log_ratio=0.0)
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        evaluate_quality(docs_df, log_ratios, rule).drop("log_ratio"), expected
    )
    accepted_rows = [row for row in rows if not reference_quality_metrics(row[1])[-1]]
    assert_rows_equal(
        filter_accepted_documents(docs_df, log_ratios, rule),
        make_documents(spark, accepted_rows),
    )


def test_sample_metrics_match_reference_without_python_udfs(spark, sample_dir, capsys):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_rows(sample_dir)
    ]
    assert_rows_equal(verdicts_df.drop("kept", "log_ratio"), expected)
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_error_rates_on_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    log_ratios = fit_log_ratios(
        docs_df, read_trusted_doc_ids(spark, sample_dir).where("doc_id % 2 = 0")
    )
    held_out_df = evaluate_quality(docs_df, log_ratios).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out_df = held_out_df.where("doc_id % 2 = 1 AND NOT base_failed")
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
