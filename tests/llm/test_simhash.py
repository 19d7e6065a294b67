"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tapewatch import workspace
from tapewatch.llm import simhash
from tapewatch.llm.queries import near_duplicates
from tapewatch.session import using_defaults
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    write_texts,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_sample_and_edge_case_documents_match_reference(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        generate_text(1, 70_000),
        *[row["text"] for row in read_rows(sample_dir)],
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        range(len(texts)),
        [f"{value:016x}" for value in fingerprints],
        reference_components(fingerprints, 3),
    )
    assert_rows_equal(near_duplicates(spark, write_texts(tmp_path, texts)), expected)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_groups_are_exact_with_transitive_matches_and_skewed_segments(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, shingle_words: col(text).cast("bigint")
    )
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(rng.choice([20, 64])), rng.randint(0, distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    docs_df = make_documents(
        spark,
        list(enumerate(map(str, np.array(fingerprints, np.uint64).view(np.int64)))),
    )
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, max_distance=distance, block_size=4
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"),
        enumerate(reference_components(fingerprints, distance)),
    )


def test_broadcasts_respect_row_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    texts = [
        generate_text(seed, word_count)
        for seed in range(10)
        for word_count in (1000, 1001, 1002)
    ]
    components = reference_components(
        [reference_fingerprint(text) for text in texts], 3
    )
    docs_df = make_documents(spark, list(enumerate(texts)))
    with using_defaults(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        assert_rows_equal(
            simhash.find_near_duplicate_groups(docs_df).drop("fingerprint"),
            enumerate(components),
        )
        assert_rows_equal(
            simhash.drop_near_duplicates(docs_df).select("doc_id"), zip(set(components))
        )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    unique_rows = [
        (1, generate_text(1, 3000)),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (None, generate_text(4)),
        (5, None),
    ]
    duplicate_rows = [
        (
            7,
            generate_text(1, 3000).upper().replace("É", "é").replace("Ñ", "ñ")
            + " more",
        ),
        (None, generate_text(2)),
        (6, " "),
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(
            make_documents(spark, duplicate_rows + unique_rows * 2)
        ),
        make_documents(spark, unique_rows),
    )
