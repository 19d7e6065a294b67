"""Quality filtering with length and repetition heuristics, followed by a likelihood ratio against trusted text.

Trusted text and the raw corpus are each modelled as a multinomial over hashed n-grams, as in data selection by
importance resampling (Xie et al., 2023). Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from tapewatch.functions.columns import ColumnOrName, fill_null
from tapewatch.llm.sampling import bounded_sample
from tapewatch.llm.text import WORD_PATTERN, let, split_words
from tapewatch.workspace import materialize_to_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Document quality thresholds. ``min_log_ratio`` is in nats per n-gram; typical text scores about 0."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 2**16,
    max_trusted: int = 20_000,
    smoothing: float = 5.0,
) -> DataFrame:
    """Compute each n-gram ``bucket``'s ``log_ratio`` of its probability in trusted text to that in all ``docs``.

    Raw counts cover every document. Trusted counts cover at most ``max_trusted`` of the ``doc_id`` values
    in ``trusted``. ``smoothing`` is a pseudocount that shrinks rare buckets towards a ratio of 1. If there
    is no trusted text, every bucket has a ratio of 1.
    """
    trusted_ids = broadcast(
        bounded_sample(trusted.select("doc_id").distinct(), max_trusted, "doc_id")
    )
    flagged = docs.select("doc_id", "text").join(
        trusted_ids.withColumn("is_trusted", lit(True)), "doc_id", "left"
    )
    # Higher-order functions are interpreted. Explode to one row per word so hashing and counting use codegen.
    tokenized = flagged.select("is_trusted", split_words("text").alias("words"))
    bigrams = tokenized.select(
        "is_trusted",
        inline(arrays_zip("words", _drop_first_word("words"))).alias("word", "next"),
    )
    ngrams = bigrams.select(
        "is_trusted",
        explode(array(*_ngram_hashes(bigrams.word, bigrams.next))).alias("hash"),
    )
    counts = ngrams.groupBy(pmod("hash", lit(num_buckets)).alias("bucket"))
    counts = materialize_to_parquet(
        counts.agg(count("*").alias("raw"), count("is_trusted").alias("trusted")),
        "ngrams",
    )
    expected = (
        col("raw") * counts.agg(try_divide(F.sum("trusted"), F.sum("raw"))).scalar()
    )
    log_ratio = log((col("trusted") + smoothing) / (expected + smoothing))
    all_buckets = docs.sparkSession.range(num_buckets).toDF("bucket")
    return all_buckets.join(counts, "bucket", "left").select(
        "bucket", fill_null(log_ratio, 0.0).alias("log_ratio")
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, mean ``log_ratio`` and ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags text that is too short or too repetitive; null or empty text has zero counts and fails.
    Each row is evaluated independently on its full text, so duplicate rows and null ids pass through. A score
    exactly at the threshold is kept. Other columns are ignored. Documents are not shuffled.
    """
    results = _with_quality_result(docs, log_ratios, rule).select(
        "row.doc_id", "verdict"
    )
    return results.select("doc_id", inline(array("verdict")))


def filter_accepted_documents(
    docs: DataFrame, log_ratios: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return (
        _with_quality_result(docs, log_ratios, rule)
        .filter("verdict.kept")
        .select("row.*")
    )


def _with_quality_result(
    docs: DataFrame, log_ratios: DataFrame, rule: QualityRule
) -> DataFrame:
    """Pair each input ``row`` with its quality ``verdict``.

    The log ratios are sent to tasks as one array. Its column is referenced once, so Spark inlines it without copying.
    """
    lookup = log_ratios.agg(
        sort_array(collect_list(struct("bucket", "log_ratio")))["log_ratio"]
    ).scalar()
    rows = docs.select(struct("*").alias("row"), "text", lookup.alias("table"))
    return rows.select(
        "row",
        _evaluate_text(fill_null("text", ""), col("table"), rule).alias("verdict"),
    )


def _evaluate_text(text: Column, lookup: Column, rule: QualityRule) -> Column:
    def compute_metrics(inputs: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(inputs.words),
            "word_chars": length(array_join(inputs.words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(inputs.words),
        }
        log_ratio = _mean_log_ratio(inputs.table, inputs.words)
        return struct(
            *[n.cast("bigint").alias(name) for name, n in counts.items()],
            log_ratio.alias("log_ratio"),
        )

    def apply_rule(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rule.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rule.min_words) | is_repetitive
        is_accepted = ~base_failed & (metrics.log_ratio >= rule.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField(
            "kept", is_accepted
        )

    return let(
        let(
            struct(split_words(text).alias("words"), lookup.alias("table")),
            compute_metrics,
        ),
        apply_rule,
    )


def _drop_first_word(words: ColumnOrName) -> Column:
    return F.slice(words, 2, size(words))


def _ngram_hashes(word: Column, next_word: Column) -> list[Column]:
    """Hash the unigram, bigram and two-character suffix. The suffix provides a signal even for unseen words."""
    return [
        F.hash(word),
        F.hash(word, fill_null(next_word, "")),
        bitwise_not(F.hash(substring(word, -2, 2))),
    ]


def _mean_log_ratio(lookup: Column, words: Column) -> Column:
    def score_word(word: Column, next_word: Column) -> Column:
        ratios = [
            get(lookup, pmod(ngram_hash, size(lookup)))
            for ngram_hash in _ngram_hashes(word, next_word)
        ]
        return reduce(add, ratios) / len(ratios)

    total = aggregate(
        zip_with(words, _drop_first_word(words), score_word),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return total / greatest(size(words), lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Candidates are found by hash, then verified by their text."""

    def get_window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_window(start)).cast("bigint"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _filter_duplicates_by_key(
        transform(starts, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_window), lambda candidate: candidate.window
    )
    covered = flatten(
        transform(
            repeated,
            lambda match: sequence(match.start, match.start + REPEAT_WINDOW - 1),
        )
    )
    return when(size(words) > REPEAT_WINDOW, size(array_distinct(covered))).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
