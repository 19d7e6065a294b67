"""Predefined corpus queries, each applying one operator to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from tapewatch.llm import mixing, multi_index
from tapewatch.llm.html_text import with_visible_text
from tapewatch.llm.packing import pack_chunks
from tapewatch.llm.personal_patterns import PATTERN_KINDS
from tapewatch.llm.quality_rules import fit_log_ratios, evaluate_quality
from tapewatch.llm.repeated_spans import remove_repeated_spans
from tapewatch.llm.secret_scan import DETECTORS, scan_secrets
from tapewatch.llm.simhash import find_near_duplicate_groups
from tapewatch.llm.site_quality import fit_classifier, score_documents
from tapewatch.llm.text import format_spans
from tapewatch.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tapewatch.sources.tables import table_path
from tapewatch.workspace import prepare_lookup_side

QUERY_ID_STEP = 100


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label rows of documents that are marked as high quality and not marked as toxic."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum in place of its token ids."""
    return pack_chunks(
        tokenize_and_chunk(docs, resolve_tokenizer_path())
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def build_source_mix_plan(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-source targets for weights cycling through 1, 2 and 3, and the copy plan that meets them."""
    targets = mixing.compute_capped_targets(
        mixing.assign_cyclic_weights(sizes, "source")
    )
    return targets, mixing.build_copy_plan(
        sizes, mixing.fit_sampling_rates(sizes, {"source": targets})
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving paragraph, list and table layout."""
    return with_visible_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, similarity to trusted text and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir)
    results = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_doc_ids(spark, data_dir))
    )
    return results.select(*results.drop("log_ratio").columns, "log_ratio")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 100 or more bytes of earlier text, with a digest of the rest."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def site_informed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using its source as host and language as path."""
    docs = read_corpus_table(spark, data_dir)
    classifier = fit_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_documents(docs, classifier, host="source", path="lang")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, treating each source as an owner with one repository per language."""
    findings = scan_secrets(
        read_corpus_table(spark, data_dir), owner="source", repository="lang"
    )
    verdict_counts = [
        _count_spans(col("spans"), "verdict", verdict)
        for verdict in ("live", "example")
    ]
    return _build_span_report(
        findings,
        "certain",
        tuple(detector.kind for detector in DETECTORS if detector.certain),
        *verdict_counts,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix the same size as the corpus."""
    sizes = mixing.compute_document_sizes(read_corpus_table(spark, data_dir), "source")
    targets, plan = build_source_mix_plan(sizes)
    targets = prepare_lookup_side(
        targets.selectExpr("source AS target_source", "size AS source_size", "target")
    )
    return (
        mixing.with_copy_counts(sizes, plan)
        .join(targets, col("source").eqNullSafe(col("target_source")))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return multi_index.search(index, queries, multi_index.estimate_search_budget(index))


def _build_span_report(
    findings: DataFrame, flag_field: str, kinds: tuple[str, ...], *extra_cols: Column
) -> DataFrame:
    """Return counts and a digest of the spans matched by fixed patterns, plus all spans formatted as text."""
    base_spans = F.filter("spans", lambda span: span[flag_field])
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    counts = [_count_spans(base_spans, "kind", kind) for kind in kinds]
    return findings.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans"), *extra_cols
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )
