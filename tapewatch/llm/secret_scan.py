"""Detect credentials and distinguish live secrets from examples by their number of owners.

A key from a tutorial appears under many owners. A leaked key has one owner, even if it appears in many
of that owner's repositories. The scan uses only built-in Spark expressions, and only hashes of the
candidates are stored or shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tapewatch.functions.columns import ColumnOrName, as_column, fill_null
from tapewatch.llm.text import let
from tapewatch.workspace import materialize_to_parquet


class SecretDetector(NamedTuple):
    """A regex rule whose capture ``group`` is a credential if it also matches the ``shape`` regex.

    Matches from high-confidence (``certain``) detectors are always reported.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    shape: str = ""
    certain: bool = False


# Require digits, uppercase and lowercase letters, a mix typical of random keys but not of long words or paths.
_MIXED_CHARSET_PATTERN = (
    r"^(?=[^0-9]*+[0-9][^0-9]*+[0-9])(?=[^A-Z]*+[A-Z][^A-Z]*+[A-Z])(?=[^a-z]*+[a-z])"
)
DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        certain=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]+", min_length=16, certain=True),
    SecretDetector("hex", r"[0-9a-f]{32,}", min_length=32, certain=True),
    # Documented token prefixes of common services, plus the JSON Web Token prefix.
    SecretDetector(
        "prefixed",
        r"(?<![\w-])(?:gh[opsur]_|glpat-|xox[abpr]-|[rs]k_live_|AIza|eyJ)[\w.-]*\w",
        min_length=20,
    ),
    SecretDetector("bearer", r"Bearer\x20+([\w.~+/-]*\w=*)", min_length=16, group=1),
    SecretDetector("url", r"://[^\s:/@]++:([^\s/@]++)@", min_length=8, group=1),
    SecretDetector(
        "random",
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        min_length=24,
        shape=_MIXED_CHARSET_PATTERN,
    ),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|0000000|1234567"
)


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    example_owners: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` in its ``text``, sorted by start, then ``DETECTORS`` order.

    A span covers a detector's full match, with offsets in code points. It includes the credential's ``digest``,
    the corpus-wide counts of ``owners`` and ``repositories`` containing it, and a ``verdict``: *example* if it has
    at least ``example_owners`` owners, else *placeholder* if it doesn't look random, else *live*. Spans from
    ``certain`` detectors are always reported. Others are reported if they are live and overlap no ``certain`` span.

    Null or empty text has no spans. Null owners count as one owner, and null repositories as one repository per
    owner. Duplicate rows are all returned but do not increase the counts. Other columns are ignored.
    """
    scanned = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        as_column(owner).alias("owner"),
        as_column(repository).alias("repository"),
        _find_candidates(fill_null("text", "")).alias("candidates"),
    )
    scanned = materialize_to_parquet(scanned, "candidates")
    candidates = scanned.select("row", "owner", "repository", inline("candidates"))
    repos_per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = repos_per_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    verdict = when(col("owners") >= example_owners, "example").when(
        col("looks_live"), "live"
    )
    # Materialize the counts so this join side is a plain scan, which lets AQE split partitions with skewed digests.
    digest_counts = materialize_to_parquet(digest_counts, "holders")
    classified = candidates.join(digest_counts, "digest").withColumn(
        "verdict", verdict.otherwise("placeholder")
    )
    span = struct(
        "kind", "start", "end", "certain", "digest", "owners", "repositories", "verdict"
    ).alias("span")
    reported = classified.filter(
        col("certain") | (col("verdict") == "live") & ~col("overlaps")
    ).groupBy("row")
    reported = reported.agg(
        sort_array(collect_list(struct("start", "order", span)))["span"].alias("spans")
    )
    return scanned.join(reported, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_candidates(text: Column) -> Column:
    """Return the matches from all detectors, sorted by start offset.

    ``overlaps`` is set if a match overlaps any earlier match or a later ``certain`` match.
    """

    def with_overlaps(sorted_matches: Column) -> Column:
        certain_starts = transform(
            sorted_matches, lambda match: when(match.certain, match.start)
        )
        prefix_max_ends = _prefix_scan(sorted_matches["end"], greatest).alias("reached")
        suffix_min_starts = reverse(_prefix_scan(reverse(certain_starts), least)).alias(
            "upcoming"
        )

        def flag_overlaps(bounds: Column) -> Column:
            def flag_match(match: Column, index: Column) -> Column:
                overlaps_earlier = get(bounds.reached, index - 1) > match.start
                overlaps_later = get(bounds.upcoming, index + 1) < match.end
                return match.withField(
                    "overlaps", coalesce(overlaps_earlier | overlaps_later, lit(False))
                )

            return transform(sorted_matches, flag_match)

        return let(struct(prefix_max_ends, suffix_min_starts), flag_overlaps)

    matches = [
        _find_matches(text, detector_index, detector)
        for detector_index, detector in enumerate(DETECTORS)
    ]
    return let(sort_array(concat(*matches)), with_overlaps)


def _find_matches(
    text: Column, detector_index: int, detector: SecretDetector
) -> Column:
    """Return a detector's leftmost non-overlapping matches, with offsets derived from gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps,
            matches,
            lambda gap, match: (length(gap) + length(match)).cast("bigint"),
        )
        ends = _prefix_scan(
            offset_deltas, lambda current, previous: current + fill_null(previous, 0)
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_candidate))
        ).otherwise(array())

    def build_candidate(match: Column, end: Column) -> Column:
        credential = regexp_extract(match, detector.pattern, detector.group)
        is_candidate = (length(credential) >= detector.min_length) & credential.rlike(
            detector.shape
        )
        fields = {
            "start": end - length(match),
            "order": lit(detector_index),
            "end": end,
            "kind": lit(detector.kind),
            "certain": lit(detector.certain),
            "digest": sha2(credential, 256),
            "looks_live": _is_likely_real_secret(credential),
        }
        return when(
            is_candidate, struct(*[value.alias(name) for name, value in fields.items()])
        )

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _is_likely_real_secret(credential: Column) -> Column:
    has_diverse_chars = size(array_distinct(split(credential, ""))) >= least(
        length(credential) * 0.6, lit(10)
    )
    return (
        has_diverse_chars
        & credential.rlike("[0-9]")
        & credential.rlike("[A-Za-z]")
        & ~credential.rlike(PLACEHOLDER_PATTERN)
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, index: combine(value, get(acc, index - stride))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )
