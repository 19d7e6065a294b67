"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from tapewatch.functions.columns import fill_null
from tapewatch.llm.ragged import lengths_to_offsets, concat_ranges, slices_by_size

CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORDS_PER_CALL = 500
_BYTES_PER_BATCH = 7_000_000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return one row per chunk, without a shuffle.

    Only documents longer than ``max_length`` are split, into full chunks and a remainder. Each chunk has an index
    (``piece``), a ``start`` offset in the document, a ``length`` and ``ids`` as little-endian unsigned 32-bit integers.
    Null or empty text yields only the EOS token. Every row is treated as a document, even with a duplicate or null
    ``doc_id``. Columns other than ``doc_id`` and ``text`` are ignored. Executors don't need the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = _choose_encoder(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], _BYTES_PER_BATCH):
                ids_with_eos = (
                    np.append(ids, eos_id).astype("<u4")
                    for ids in encode(tokenizer, batch["text"][row_slice])
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], ids_with_eos, max_length
                )
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(fill_null("text", "")).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, CHUNKS_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded_docs: Iterator[np.ndarray], max_length: int
) -> pa.RecordBatch:
    chunk_records = [
        (row_index, start, ids[start : start + max_length])
        for row_index, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), max_length)
    ]
    row_indices, starts, chunks = zip(*chunk_records)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.array(row_indices)),
            "piece": pa.array(np.array(starts) // max_length, pa.int32()),
            "start": np.array(starts),
            "length": [len(chunk) for chunk in chunks],
            "ids": [chunk.tobytes() for chunk in chunks],
        }
    )


def _choose_encoder(
    tokenizer: Tokenizer,
) -> Callable[[Tokenizer, pa.Array], Iterator[np.ndarray]]:
    """Use per-word encoding if the tokenizer marks word ends and a probe shows it ignores case and whitespace."""
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        word_encoder = partial(_encode_by_word, ends_word)
        probe_text = " \n".join(
            [_LATIN_LETTERS, *[f"Word{char}" for char in string.punctuation]]
        )
        if np.array_equal(
            *[
                next(encode(tokenizer, pa.array([probe_text])))
                for encode in (word_encoder, _encode_by_text)
            ]
        ):
            return word_encoder
    return _encode_by_text


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )


def _encode_by_word(
    ends_word: np.ndarray, tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Encode each distinct word once, which is many times faster than encoding the full texts.

    A word of Latin letters with optional trailing punctuation is split into a lowercase stem and a remainder.
    Any other word has an empty stem and is encoded entirely as a remainder.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    suffixes = pc.utf8_ltrim(words.dictionary, _LATIN_LETTERS)
    is_simple_word = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
    stems = pc.if_else(
        is_simple_word,
        pc.utf8_lower(pc.ascii_rtrim(words.dictionary, string.punctuation)),
        "",
    )
    stems = stems.dictionary_encode()
    remainders = pc.if_else(
        is_simple_word, suffixes, words.dictionary
    ).dictionary_encode()
    encoded = _encode_stems(
        ends_word, tokenizer, stems.dictionary
    ), _encode_words_individually(tokenizer, remainders.dictionary)
    ids, lengths = map(np.concatenate, zip(*encoded))
    part_indices = np.column_stack(
        [
            stems.indices.to_numpy(),
            remainders.indices.to_numpy() + len(stems.dictionary),
        ]
    )
    ids = ids[
        concat_ranges(
            lengths_to_offsets(lengths)[part_indices.ravel()],
            lengths[part_indices.ravel()],
        )
    ]
    lengths = lengths[part_indices].sum(axis=1)
    offsets = lengths_to_offsets(lengths)
    for word_indices in np.split(
        words.indices.to_numpy(), word_lists.offsets.to_numpy()[1:-1]
    ):
        yield ids[concat_ranges(offsets[word_indices], lengths[word_indices])]


def _encode_stems(
    ends_word: np.ndarray, tokenizer: Tokenizer, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode space-joined batches of stems with a minimal tokenizer, as they need no normalising or further splitting."""
    stem_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    batch_starts = range(0, len(stems), _WORDS_PER_CALL)
    lines = (
        " ".join(stems[start : start + _WORDS_PER_CALL].to_pylist())
        for start in batch_starts
    )
    ids = np.concatenate(
        [
            np.array(stem_tokenizer.encode_batch_fast([line])[0].ids, np.uint32)
            for line in lines
        ]
    )
    lengths = np.zeros(len(stems), np.int64)
    lengths[pc.binary_length(stems).to_numpy() > 0] = np.diff(
        np.flatnonzero(ends_word[ids]), prepend=-1
    )
    return ids, lengths


def _encode_words_individually(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        lengths.append(np.fromiter(map(len, encoded), np.int64))
    return np.concatenate(ids), np.concatenate(lengths)
