"""Tests for suffix arrays and repeated span removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tapewatch.llm.anchors import find_anchor_runs
from tapewatch.llm.queries import repeated_passages
from tapewatch.llm.ragged import lengths_to_offsets
from tapewatch.llm.repeated_spans import remove_repeated_spans
from tapewatch.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, read_rows
from tests.support import assert_rows_equal


def reference_span_removal(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\1\2\xff", bytes(range(1, 256))])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet):
    rng = random.Random(0)
    for size in [0, 1, 2, 3, 9, 40, 300]:
        text = bytes(rng.choices(alphabet, k=size)) * 2
        data = np.frombuffer(text, np.uint8)
        suffixes = build_suffix_array(data, len(text))
        assert suffixes.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        expected_lcp = [
            min(20, len(os.path.commonprefix([text[a:], text[b:]])))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert build_lcp_array(data, suffixes, 20).tolist()[1:] == expected_lcp


def test_every_window_has_one_anchor_and_identical_windows_share_it():
    texts = [
        generate_text(1, 9000).encode(),
        b"ab" * 900,
        generate_text(1, 9000).encode()[37:],
        b"x" * 100,
    ]
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchors_by_window, covered_windows = {}, []
    anchor_runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 100, 33
    )
    for text_index, run_start, window_count, anchor, _ in zip(*anchor_runs):
        for start in range(run_start, run_start + window_count):
            assert (
                anchors_by_window.setdefault(
                    texts[text_index][start : start + 100], anchor
                )
                == anchor
            )
            covered_windows.append((text_index, start))
    assert covered_windows == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 99)
    ]


@pytest.mark.parametrize(
    ("window", "shard_fragments"), [(100, 2000), (100, 16), (5, 200)]
)
def test_removal_matches_reference_with_edge_cases_and_skewed_shards(
    spark, window, shard_fragments
):
    passage = generate_text(1, 60)
    line = generate_text(2, 200).replace("é", "e").replace("ñ", "n")
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            line[:99],
            line[:99],
            line[200:300],
            line[200:300],
            line[400:450],
            line[450:500],
            line[400:500],
        ],
        *[
            "a" * 101,
            "\0" * 150,
            "To " * 3000,
            "é" + line[600:700] + "é",
            "ĩ" + line[600:700] + "è",
        ],
        *[generate_text(3, 20_000) + generate_text(3, 300), *[passage] * 30],
        *[
            f"{generate_text(100 + n, 20)} {passage} {generate_text(200 + n % 30, 20)}"
            for n in range(60)
        ],
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    docs_df = make_documents(
        spark, [*rows, *rows[-3:], (rows[-1][0], " " + line), (None, passage)]
    ).repartition(3)
    result = remove_repeated_spans(docs_df, window, shard_fragments).collect()
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert actual == list(reference_span_removal(rows, window))
    assert all(row.text == row.kept.decode(errors="ignore") for row in result)


def test_sample_documents_match_reference(spark, sample_dir):
    removals = reference_span_removal(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)], 100
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in removals
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
