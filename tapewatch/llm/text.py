"""Column expressions for text and text spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    transform,
)

from tapewatch.functions.columns import ColumnOrName, fill_null

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(fill_null(text, ""), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
