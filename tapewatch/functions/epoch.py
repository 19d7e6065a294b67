"""UTC calendar arithmetic on epoch microseconds.

Time buckets are computed with integer arithmetic. This is cheaper per row than formatting or
truncating timestamps, and is independent of the session and system time zones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    month,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

from tapewatch.functions.columns import ColumnOrName, as_column
from tapewatch.functions.numeric import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Microseconds per unit, for the epoch time units used by sources.
UNITS = {"us": 1, "ms": MILLISECOND, "s": SECOND}

# ISO 8601 timestamps: the first pattern matches the format Spark can cast, the second both basic and extended formats.
# The second pattern captures year, month, day, hour, minute, second and offset.
_CASTABLE_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)\z"


def period_start(micros: ColumnOrName, period_micros: int) -> Column:
    """Floor epoch microseconds to a multiple of ``period_micros``."""
    return as_column(micros) - pmod(micros, lit(period_micros))


def utc_hour(micros: ColumnOrName) -> Column:
    """Return the start of the UTC hour as a timestamp."""
    return timestamp_micros(period_start(micros, HOUR))


def utc_date(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, DAY).cast("int"))


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the number of UTC days since the Unix epoch."""
    return floor_div(unix_micros(timestamp), DAY)


def utc_month(micros: ColumnOrName) -> Column:
    """Return the first day of the UTC month. Use it as a cheap grouping key and format it after aggregation."""
    return trunc(utc_date(micros), "month")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return concat(
        year(date).cast("string"), lit("-"), lpad(month(date).cast("string"), 2, "0")
    )


def month_index(date: ColumnOrName) -> Column:
    """Return an integer index for the date's month, such that consecutive months differ by one."""
    return year(date) * 12 + month(date)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``. Return null for any other input."""
    text = as_column(text)
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    normalized = replace(
        regexp_replace(extended, ":(?=[Z+-])", ":00"), lit(","), lit(".")
    )
    return (
        when(text.rlike(_CASTABLE_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision and a ``+00:00`` offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    fraction = lpad(pmod(unix_micros(timestamp), lit(SECOND)).cast("string"), 6, "0")
    iso_seconds = replace(substring(utc_ntz.cast("string"), 1, 19), lit(" "), lit("T"))
    return concat(iso_seconds, lit("."), fraction, lit("+00:00"))
