"""Detect secrets and distinguish likely live credentials from widely copied examples.

A real credential belongs to one owner, while a tutorial key appears in many owners' repositories.
Distinct repositories and owners are therefore counted for each candidate's hash across the corpus.
Only built-in Spark expressions are used, and plaintext secrets are never stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.workspace import materialize_with_ids
from formbook.operators.groups import build_lookup_table

BASE_KINDS = ("assign", "access", "hex")
REDACTION_MARKER = "[SECRET]"


@dataclass(frozen=True)
class _Detector:
    """A regex rule whose capture ``group`` is a secret of at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


_DETECTORS = (
    _Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    _Detector("access", "AKIA[A-Z0-9]{16,}"),
    _Detector("hex", "[0-9a-f]{24,}"),
    # Documented token prefixes for common services, plus the JSON Web Token prefix.
    _Detector(
        "service",
        r"(?<![\w-])(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|AIza|eyJ)[\w.-]{15,}\w",
    ),
    _Detector("url", r"://[^\s/:@]+:([^\s/@]+)@", group=1, shortest=6),
    _Detector("bearer", r"Bearer ([\w.~+/=-]+)", group=1, shortest=16),
    _Detector(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\w+/=\s]+)", group=1
    ),
)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{5}|123456|abcdef"
)
_MIN_ENTROPY_BITS_PER_CHAR = 3.0


def _entropy(value: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(value, char)), F.length(value)
        )
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _looks_random(secret: Column) -> Column:
    return (_entropy(secret) >= _MIN_ENTROPY_BITS_PER_CHAR) & ~secret.rlike(
        _PLACEHOLDER_PATTERN
    )


def _matches(rank: int, detector: _Detector) -> Column:
    """Return a detector's matches in order, each with the length of the preceding ``gap``."""
    raw_matches = F.col(detector.kind)
    pattern = detector.pattern
    gaps = F.slice(F.split("text", pattern), 1, F.size(raw_matches))

    def parse_match(match: Column, gap: Column) -> Column:
        secret = F.regexp_extract(match, pattern, detector.group)
        lengths = (F.length(gap).alias("gap"), F.length(match).alias("length"))
        return F.struct(*lengths, secret.alias("secret"))

    def build_match_metadata(match: Column) -> Column:
        secret = match["secret"]
        return F.struct(
            F.lit(rank).alias("rank"),
            match["gap"].alias("gap"),
            match["length"].alias("length"),
            F.when(F.length(secret) >= detector.shortest, F.sha2(secret, 256)).alias(
                "sha256"
            ),
            _looks_random(secret).alias("random"),
        )

    matches = F.transform(
        F.zip_with(raw_matches, gaps, parse_match), build_match_metadata
    )
    return F.when(F.size(raw_matches) > 0, matches).otherwise(F.array())


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match that meets the minimum length, with its ``end`` offset."""
    matches = scanned.select(
        "row", "holder", F.posexplode("matches").alias("place", "match")
    )
    running_window = Window.partitionBy("row", "rank").orderBy("place")
    spans = matches.select("row", "holder", "place", "match.*")
    spans = spans.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    return spans.filter("sha256 IS NOT NULL")


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per secret. Each step aggregates map-side."""
    origins = candidates.select("sha256", "holder.*").distinct()
    repos_per_owner = origins.groupBy("sha256", "owner").count()
    return build_lookup_table(
        repos_per_owner, ["sha256"], repositories=F.sum("count"), owners=F.count("*")
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` in its ``text``, by start offset then kind.

    Each secret has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), its value's
    ``sha256``, the number of ``repositories`` and ``owners`` with that value, and a ``verdict``:

    - ``example`` if it meets both ``min_example_owners`` and ``min_example_repos``;
    - ``live`` if it doesn't, and looks random rather than like a word or a placeholder;
    - ``weak`` otherwise.

    ``BASE_KINDS`` are always reported, other kinds only when live. ``repository_col`` and
    ``owner_col`` identify a document's origin; null counts as a distinct value. Null or empty texts
    have no secrets, and long texts are scanned in full. Duplicate rows are all returned but don't
    increase the counts. Other columns are ignored, and empty input returns an empty result.
    """
    origin = F.struct(
        F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository")
    )
    text = F.col("text").cast("string")
    match_cols = (
        F.regexp_extract_all(text, F.lit(d.pattern), 0).alias(d.kind)
        for d in _DETECTORS
    )
    extracted = docs.select("doc_id", origin.alias("holder"), text, *match_cols)
    matches = F.concat(
        *(_matches(rank, detector) for rank, detector in enumerate(_DETECTORS))
    )
    scanned = materialize_with_ids(
        extracted.select("doc_id", "holder", matches.alias("matches")), "row"
    )

    candidates = _extract_candidates(scanned)
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repos
    )
    classified = candidates.join(
        _count_repositories_and_owners(candidates), "sha256"
    ).withColumns(
        {
            "kind": F.get(F.lit([detector.kind for detector in _DETECTORS]), "rank"),
            "start": F.col("end") - F.col("length"),
            "verdict": F.when(is_example, "example")
            .when(F.col("random"), "live")
            .otherwise("weak"),
        }
    )
    reported = classified.filter(
        F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")
    )
    secret = F.struct(
        "kind", "start", "end", "sha256", "repositories", "owners", "verdict"
    )
    sorted_secrets = F.array_sort(
        F.collect_list(F.struct("start", "rank", secret.alias("secret")))
    )
    secrets_by_row = reported.groupBy("row").agg(
        sorted_secrets["secret"].alias("secrets")
    )
    secrets = F.coalesce("secrets", F.array()).alias("secrets")
    return scanned.join(secrets_by_row, "row", "left").select("doc_id", secrets)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Redact every value in ``text`` that :func:`scan_secrets` could classify as live.

    All random-looking matches are redacted regardless of owner and repository counts, because
    deduplication or sampling can lower those counts enough to reclassify an example as live. No rows
    are shuffled or dropped, null texts stay null, and all other text is preserved at any length.
    """
    # Redact bare keys last, since they may be part of a longer secret.
    for detector in sorted(_DETECTORS, key=lambda d: d.kind in BASE_KINDS):
        docs = docs.withColumn("text", _mask_matches(F.col("text"), detector))
    return docs


def _mask_matches(text: Column, detector: _Detector) -> Column:
    def redact(match: Column) -> Column:
        secret = F.regexp_extract(match, detector.pattern, detector.group)
        is_secret = (F.length(secret) >= detector.shortest) & _looks_random(secret)
        return F.when(
            is_secret, F.replace(match, secret, F.lit(REDACTION_MARKER))
        ).otherwise(match)

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), redact
    )
    gaps = F.split(text, detector.pattern)
    parts = F.zip_with(gaps, matches, lambda gap, match: F.concat_ws("", gap, match))
    return F.when(text.rlike(detector.pattern), F.array_join(parts, "")).otherwise(text)
