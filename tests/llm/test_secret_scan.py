"""Tests for secret scanning against reference regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

from tapewatch.llm.queries import secret_spans
from tapewatch.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_rows, write_texts

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_on_sample_random_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "toKen",
        *"=: \"'😀\n",
        "AKIA",
        "Q7Q7Q7",
        "0a1b2c3d4e5f6a7b",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=40)) for _ in range(500)],
        "token=token: abcdefghijk",
    ]
    texts += [
        "secret = made-up-value é " * 5000,
        "f" * 500_000,
        *[row["text"] for row in read_rows(sample_dir)],
    ]
    report = (
        secret_spans(spark, write_texts(tmp_path, texts)).orderBy("doc_id").collect()
    )
    for row, text in zip(report, texts, strict=True):
        expected_spans = reference_spans(text)
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    shared_token = "Bearer Zq81mmTw40xkLp92vb"
    single_owner_token = "Bearer Hn57ccRe13yuWd68gs"
    assignment = "token=Vb72nnQa05"
    rows = [
        *[
            (1, f"{shared_token} {assignment}", "docs", owner)
            for owner in ("a", "b", None)
        ],
        *[
            (2, single_owner_token, repository, "a")
            for repository in ("web", "api", "api", None)
        ],
        (3, "password = changeme123 and Bearer your_token_goes_here_12", "web", "b"),
        (
            4,
            "db://admin:Tk39sPw7ee@example.org Lm20XoPa83kkRt56ZuBn71Qe AnOrdinaryButVeryLongIdentifier",
            "web",
            "b",
        ),
        (None, "token: Ws44JdUy97hhCx15NrGe62Ai", None, None),
    ]
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.owners, span.repositories, span.verdict)
                for span in row.spans
            ],
        )
        for row in scan_secrets(
            make_documents(spark, rows), owner="source", repository="lang"
        )
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == [
        (None, [("assign", 1, 1, "live")]),
        *[(1, [("assign", 3, 3, "example")])] * 3,
        *[(2, [("bearer", 1, 3, "live")])] * 4,
        (3, [("assign", 1, 1, "placeholder")]),
        (4, [("url", 1, 1, "live"), ("random", 1, 1, "live")]),
    ]
