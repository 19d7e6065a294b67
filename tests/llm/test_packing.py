"""Tests for tokenization and sequence packing, using exact round trips and bounds on the bin count."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapewatch.llm.configurations import solve_fractional_cover, plan_bins
from tapewatch.llm.packing import assemble_sequences, pack_chunks
from tapewatch.llm.queries import packed_sequences
from tapewatch.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def sequence_sizes(packed_rows):
    """Return the token count of each sequence, asserting that its chunks have no gaps or overlaps."""
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


def count_bins(demand):
    placed_counts = np.zeros_like(demand)
    plan = plan_bins(demand)
    for configuration, bin_count in plan:
        assert sum(configuration) < len(demand) and bin_count > 0
        np.add.at(placed_counts, list(configuration), bin_count)
    assert (placed_counts == demand).all()
    return sum(bin_count for _, bin_count in plan)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_bin_count_is_close_to_volume_lower_bound(scale):
    lengths = np.random.default_rng(0).lognormal(4.2, 1, 20_000).astype(int) % 512 + 1
    assert (
        count_bins(np.bincount(lengths, minlength=513) * scale)
        <= 1.001 * scale * lengths.sum() / 512 + 1
    )


def test_linear_program_beats_best_fit_decreasing_on_its_worst_case():
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1000
    )
    assert sum(solve_fractional_cover(demand).values()) == pytest.approx(9000, rel=0.01)
    # Best-fit decreasing needs 11,000 bins.
    assert count_bins(demand) <= 9100


def test_plans_for_random_demands_place_every_item():
    rng = np.random.default_rng(1)
    for _ in range(100):
        count_bins(np.bincount(rng.integers(1, 21, rng.integers(0, 60)), minlength=21))


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_tokens_of_edge_case_documents(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>x ́a ΟΔΟΣ 's",
        "a " * 63,
        "a " * 64,
        generate_text(1, 5000),
        "z" * 3000,
    ]
    fragments = [*"aSsZÉßÿµªİ×'.,<|>7  \n\xa0\u0301", "<|endoftext|>", "'ll"]
    texts.append("".join(np.random.default_rng(0).choice(fragments, 20_000)))
    rows = [
        *enumerate(texts),
        (3, "one"),
        (None, "no id"),
        *[(100 + n, generate_text(n, n)) for n in range(40)],
    ]
    packed_df = pack_chunks(
        with_conflicting_columns(
            tokenize_and_chunk(
                make_documents(spark, rows), resolve_tokenizer_path(vocabulary), 64
            )
        ),
        64,
    )
    expected = list(reference_chunks(rows, resolve_tokenizer_path(vocabulary), 64))
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert max(sequence_sizes(packed_df.collect())) == 64
    unpacked = [
        (doc_id, chunk.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, chunk in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(make_dataframe(spark, [(9,), (None,), (3,)], "length bigint"), 8)


def test_sample_documents_match_reference_and_pack_near_optimally(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    chunks = reference_chunks(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)],
        resolve_tokenizer_path(),
        4096,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks],
    )
    sizes = sequence_sizes(packed_df.collect())
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1
