"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Other nulls and extra
columns are passed through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapewatch.llm import mixing, personal_data, quality_rules, queries, simhash
from tapewatch.workspace import materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as trusted in ``sf_dir``."""
    log_ratios = quality_rules.fit_log_ratios(
        docs, queries.read_trusted_doc_ids(spark, sf_dir)
    )
    return quality_rules.filter_accepted_documents(docs, log_ratios)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents using SimHash, keeping the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    masked_df = personal_data.mask_personal_data(docs, personal_data.fit_tagger(docs))
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep the original document ID."""
    _, plan = queries.build_source_mix_plan(
        mixing.compute_document_sizes(docs, "source")
    )
    return mixing.resample_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
