"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: float | str) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def prevent_inlining(value: ColumnOrName) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it."""
    return explode(array(value))
