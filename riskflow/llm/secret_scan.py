"""Detect credentials, using distinct owner counts to distinguish live secrets from copied examples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import alias_columns, with_costly_columns
from riskflow.llm.rows import salted_join, text_or_empty


@dataclass(frozen=True)
class Rule:
    """Regex detection rule. ``group`` captures the secret, which needs at least ``least_length`` characters."""

    pattern: str
    group: int = 0
    least_length: int = 1


# Matches for these rules are always reported.
BASE_RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": Rule("AKIA[A-Z0-9]{16,}"),
    "hex": Rule("[0-9a-f]{24,}"),
}
# Matches for these rules are reported unless classified as examples or placeholders.
EXTENDED_RULES = {
    "vendor": Rule(
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|eyJ)[\w.-]{19,}\w"
    ),
    "login": Rule(r"://[^\s:/@]++:([^\s/@]++)@", 1, 6),
    "private_key": Rule(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([^-]++)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        1,
        32,
    ),
    "bearer": Rule(r"Bearer\x20++([A-Za-z0-9+/_.=-]++)", 1, 20),
}
RULES = BASE_RULES | EXTENDED_RULES
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|redacted|change_?me|your[_-]|xxxx|^password\d*$|^\$\{"
MIN_DISTINCT_CHARACTERS = 5


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repos: int = 10
) -> DataFrame:
    """Return ``doc_id`` and the detected ``secrets``, ordered by position, for each input row.

    Each secret has a ``kind``, ``start`` and ``end`` offsets in code points, the ``sha256`` of its value, corpus-wide
    counts of the distinct ``owners`` and ``repositories`` with that value, and a ``verdict``:

    - ``example``: has at least ``min_example_owners`` owners, or has multiple owners and appears in at least
      ``min_example_repos`` repositories;
    - ``placeholder``: matches ``PLACEHOLDER_PATTERN`` or has too few distinct characters;
    - ``shared``: has more than one owner;
    - ``live``: has a single owner, in any number of repositories.

    ``repository`` and ``owner`` are column names. Secret values are hashed on extraction and never stored or shuffled.
    Null or empty text has no secrets, and long texts are not truncated. All null owners count as one, as do an owner's
    null repositories. Duplicate rows each get a result but are counted once. IDs are only passed through, so they may
    be null. Other columns are ignored. Empty input produces empty output.
    """
    input_df = docs.select("doc_id", repository, owner, text_or_empty()).toDF(
        "doc_id", "repository", "owner", "text"
    )
    matches_df, metrics = checkpoint_with_metrics(
        _extract_matches(input_df), matches=F.sum(size("matches"))
    )
    candidates = checkpoint(_compute_match_spans(matches_df))
    repo_counts = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    stats_df = repo_counts.groupBy("sha256").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    enriched_df = salted_join(
        candidates,
        metrics["matches"] or 0,
        checkpoint(stats_df),
        "sha256",
        salt_by="row",
    )

    is_shared = col("owners") > 1
    is_example = (col("owners") >= min_example_owners) | is_shared & (
        col("repositories") >= min_example_repos
    )
    verdict = (
        when(is_example, "example")
        .when(col("placeholder"), "placeholder")
        .when(is_shared, "shared")
    )
    classified_df = enriched_df.withColumn("verdict", verdict.otherwise("live"))
    reported_df = classified_df.filter(
        col("kind").isin(*BASE_RULES) | col("verdict").isin("live", "shared")
    )
    secret = struct(
        "start", "end", "kind", "sha256", "owners", "repositories", "verdict"
    )
    secrets_df = reported_df.groupBy("row").agg(
        sort_array(collect_list(secret)).alias("secrets")
    )
    return matches_df.join(secrets_df, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _extract_matches(df: DataFrame) -> DataFrame:
    """Replace each text with its regex matches. Splitting on each pattern gives the gaps used to compute offsets."""
    match_cols = {
        kind: regexp_extract_all("text", lit(rule.pattern), 0)
        for kind, rule in RULES.items()
    }

    def build_rule_matches(kind: str, rule: Rule) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            value = (
                regexp_extract(match, rule.pattern, rule.group) if rule.group else match
            )
            fields = {
                "kind": lit(kind),
                "gap": length(gap),
                "length": length(match),
                "long_enough": length(value) >= rule.least_length,
                "sha256": sha2(value, 256),
                "placeholder": value.rlike(PLACEHOLDER_PATTERN)
                | _has_few_distinct_characters(value),
            }
            return struct(*alias_columns(fields))

        gaps = F.slice(split("text", rule.pattern), 1, size(kind))
        return when(size(kind) > 0, zip_with(kind, gaps, to_match_struct)).otherwise(
            array()
        )

    all_matches = concat(
        *(build_rule_matches(kind, rule) for kind, rule in RULES.items())
    )
    columns = {"row": monotonically_increasing_id(), "matches": all_matches}
    return with_costly_columns(df, match_cols).select(
        "doc_id", "repository", "owner", *alias_columns(columns)
    )


def _has_few_distinct_characters(value: Column) -> Column:
    """Check for fewer than ``MIN_DISTINCT_CHARACTERS`` distinct characters by removing one per iteration."""
    iterations = sequence(lit(2), lit(MIN_DISTINCT_CHARACTERS))
    return (
        aggregate(iterations, value, lambda acc, _: replace(acc, left(acc, lit(1))))
        == ""
    )


def _compute_match_spans(matches_df: DataFrame) -> DataFrame:
    """Explode matches into one row per candidate, with its start and end offsets."""
    exploded_df = matches_df.select(
        "row", "repository", "owner", posexplode("matches").alias("place", "match")
    )
    window = (
        Window.partitionBy("row", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = exploded_df.select("*", "match.*").withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    spans_df = offsets_df.filter("long_enough").withColumn(
        "start", col("end") - col("length")
    )
    return spans_df.select(
        "row", "repository", "owner", "kind", "start", "end", "sha256", "placeholder"
    )
