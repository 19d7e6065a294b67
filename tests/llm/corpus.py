"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank cell draw size rate copies kept words spans start end bytes origin fingerprint node piece length "
    "offset sequence_id lane shard host path quality owner digest hash count n total"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "İstanbul ÄÖÜ ß é 😀 日本語\x0b\x00 x\x1cy z",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with high-frequency stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo bi da é ñu".split()

    def generate_word() -> str:
        is_stop_word = rng.random() < 0.3
        return (
            rng.choice(["the", "of", "and", "a", "to"])
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (doc_id, text, lang, source) tuples and add conflicting columns. Trailing fields are optional."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return with_conflicting_columns(
        make_dataframe(spark, records, SCHEMAS["documents"])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that ``df`` doesn't already have."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_texts(folder: Path, texts: list[str | None]) -> str:
    """Write a corpus with one document per text and sequential IDs starting at 0."""
    return write_corpus(
        folder,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
