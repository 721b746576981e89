"""Reference profiles and the population stability index (PSI).

A profile is one row per reference batch, with arrays indexed by numeric feature. Drift detection takes three steps:
count the values below each bin edge (the ``ranks``), compute a PSI per feature, and aggregate the features into one
drift result. Ranks are additive, so they can be computed from partial aggregates, shards or a stream.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskflow.functions.scalars import complex_literal, is_true, null_if_empty
from riskflow.operators.features import (
    NUMERIC_FEATURES,
    feature_name,
    label,
    numeric_features,
    per_feature,
)
from riskflow.operators.joins import Lookup

BIN_COUNT = 10
PSI_THRESHOLD = 0.2
RATE_THRESHOLD = 0.05

# Smoothing floor for bin proportions, minimum reported PSI, and tolerances for treating a feature as constant.
MIN_BIN_PROPORTION = 1e-6
PSI_EPSILON = 1e-12
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

BATCH_PAIR_KEYS = ["batch_id", "reference_batch_id"]
DRIFT_RESULT_COLUMNS = ("max_feature_psi", "positive_rate_delta", "degraded")


def select_monitored_features(transactions: DataFrame) -> DataFrame:
    """Select the IDs, numeric features and label from stored transactions."""
    return transactions.select("row_id", "batch_id", *numeric_features(), label())


def is_degraded(
    psi_threshold: Column | float, rate_threshold: Column | float
) -> Column:
    """Return whether the maximum PSI or fraud rate delta reaches its threshold. A null rate delta never triggers."""
    return (col("max_feature_psi") >= psi_threshold) | is_true(
        col("positive_rate_delta") >= rate_threshold
    )


def compute_bin_edges(features: DataFrame, bin_count: int = BIN_COUNT) -> DataFrame:
    """Compute bin edges and summary statistics per batch. ``empty_features`` lists all-null features, which prevent profiling.

    Equal-width bins span each feature's minimum to maximum. A nearly constant feature gets a single padded bin.
    """
    if bin_count < 1:
        raise ValueError(f"A profile needs at least one bin, not {bin_count}.")

    def build_edges(low: Column, high: Column) -> Column:
        value_range = high - low
        lower_edges = transform(
            sequence(lit(0), lit(bin_count - 1)),
            lambda i: low + i * (value_range / bin_count),
        )
        is_constant = value_range <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(
            high
        )
        padding = when(F.abs(low) <= ABSOLUTE_TOLERANCE, 1.0).otherwise(
            0.1 * F.abs(low)
        )
        return when(is_constant, array(low - padding, high + padding)).otherwise(
            array_append(lower_edges, high)
        )

    batch_stats = features.groupBy("batch_id").agg(
        count("*").alias("reference_rows"),
        avg("label").alias("reference_positive_rate"),
        per_feature(avg).alias("means"),
        per_feature(F.min).alias("lows"),
        per_feature(F.max).alias("highs"),
    )
    empty_features = F.filter(
        complex_literal(NUMERIC_FEATURES, "array<string>"),
        lambda _, i: isnull(get("lows", i)),
    )
    profile_columns = {
        "edges": zip_with("lows", "highs", build_edges),
        "empty_features": null_if_empty(array_join(empty_features, ", ")),
    }
    return batch_stats.withColumns(profile_columns).drop("lows", "highs")


def compute_edge_ranks(
    features: DataFrame, keys: Sequence[str], bin_count: int = BIN_COUNT
) -> DataFrame:
    """Compute ``ranks``, the number of values below each edge in the ``edges`` column, per group and ``feature_no``.

    The last bin is right-inclusive, so the last edge's rank also counts values equal to it.
    """
    exploded_features = posexplode(array(*NUMERIC_FEATURES)).alias(
        "feature_no", "value"
    )
    feature_edges = element_at("edges", col("feature_no") + 1)
    feature_values = features.select(
        *keys, "label", "edges", exploded_features
    ).withColumn("edges", feature_edges)
    value, edges = col("value"), col("edges")
    lower_edge_ranks = array(
        *(count_if(value < get(edges, i)) for i in range(bin_count))
    )
    last_edge_rank = count_if(value <= element_at(edges, -1))
    return feature_values.groupBy(*keys, "feature_no").agg(
        count("*").alias("rows_count"),
        avg("label").alias("current_positive_rate"),
        count(value).alias("values_count"),
        avg(value).alias("current_mean"),
        array_append(
            F.slice(lower_edge_ranks, 1, F.max(size(edges)) - 1), last_edge_rank
        ).alias("ranks"),
    )


def with_bin_proportions(ranks: DataFrame) -> DataFrame:
    """Add value counts ``below``, ``inside`` and ``above`` the bin range, ``bin_counts`` and smoothed ``current_shares``."""
    return ranks.selectExpr(
        "*",
        "ranks[0] AS below",
        "element_at(ranks, -1) - ranks[0] AS inside",
        "values_count - element_at(ranks, -1) AS above",
        "transform(slice(ranks, 2, size(ranks)), (rank, no) -> rank - ranks[no]) AS bin_counts",
        f"transform(bin_counts, size -> greatest(size / greatest(inside, 1), double({MIN_BIN_PROPORTION}))) AS floored",
        """aggregate(
            floored, 0D, (total, share) -> total + share, total -> transform(floored, share -> share / total)
        ) AS current_shares""",
    ).drop("floored")


def _collect_in_feature_order(value: Column) -> Column:
    return sort_array(collect_list(struct("feature_no", value.alias("item"))))["item"]


def _zero_negligible_psi(psi: Column) -> Column:
    return when(psi < PSI_EPSILON, 0.0).otherwise(psi)


def build_profiles(
    features: DataFrame, bin_edges: DataFrame, bin_count: int = BIN_COUNT
) -> DataFrame:
    """Build profiles by adding each batch's smoothed bin proportions to the output of ``compute_bin_edges``."""
    edges_lookup = Lookup(
        bin_edges.filter("empty_features IS NULL").drop("empty_features"), "batch_id"
    )
    ranks = compute_edge_ranks(
        edges_lookup.attach(features, salt_by="row_id"), ["batch_id"], bin_count
    )
    proportions = (
        with_bin_proportions(ranks)
        .groupBy("batch_id")
        .agg(_collect_in_feature_order(col("current_shares")).alias("shares"))
    )
    return edges_lookup.attach(proportions, salt_by="batch_id").withColumnRenamed(
        "batch_id", "reference_batch_id"
    )


def profile_batches(features: DataFrame) -> Lookup:
    """The profiles of all batches that have one, by ``reference_batch_id``."""
    return Lookup(
        build_profiles(features, compute_bin_edges(features)), "reference_batch_id"
    )


def compute_feature_drift(ranks: DataFrame) -> DataFrame:
    """Compute each feature's ``psi`` and mean shift from ranks joined to their reference profile."""
    feature_stats = with_bin_proportions(ranks).selectExpr(
        "* EXCEPT (means, edges, shares)",
        "means[feature_no] AS reference_mean",
        "current_mean - means[feature_no] AS mean_delta",
        "edges[feature_no] AS bin_edges",
        "shares[feature_no] AS reference_shares",
        "zip_with(current_shares, shares[feature_no], (now, before) -> (now - before) * ln(now / before)) AS psi_terms",
    )
    psi = aggregate(
        "psi_terms", lit(0.0), lambda acc, term: acc + term, _zero_negligible_psi
    )
    return feature_stats.select("*", feature_name("feature_no"), psi.alias("psi"))


def compute_bin_contributions(feature_drift: DataFrame) -> DataFrame:
    """Return one row per batch, feature and bin, with the bin's contribution to the PSI."""
    bins = arrays_zip("bin_counts", "current_shares", "reference_shares", "psi_terms")
    return feature_drift.select(
        "batch_id", "feature", "bin_edges", posexplode(bins).alias("bin_no", "bin")
    ).select(
        "batch_id",
        "feature",
        "bin_no",
        expr("bin_edges[bin_no] AS lower_edge"),
        expr("bin_edges[bin_no + 1] AS upper_edge"),
        col("bin.bin_counts").alias("current_count"),
        col("bin.current_shares").alias("current_share"),
        col("bin.reference_shares").alias("reference_share"),
        _zero_negligible_psi(col("bin.psi_terms")).alias("psi_term"),
    )


def summarize_drift(
    feature_drift: DataFrame,
    psi_threshold: float = PSI_THRESHOLD,
    rate_threshold: float = RATE_THRESHOLD,
) -> DataFrame:
    """Return one drift result per batch and reference, with per-feature details in ``feature_results``."""
    drifted_feature = when(col("psi") >= psi_threshold, col("feature"))
    details = struct("feature", "psi", "reference_mean", "current_mean", "mean_delta")
    summary = feature_drift.groupBy(*BATCH_PAIR_KEYS).agg(
        F.max("rows_count").alias("rows_count"),
        F.max("psi").alias("max_feature_psi"),
        sort_array(collect_list(drifted_feature)).alias("drifted_features"),
        F.max("reference_positive_rate").alias("reference_positive_rate"),
        F.max("current_positive_rate").alias("current_positive_rate"),
        expr(
            "max(abs(current_positive_rate - reference_positive_rate)) AS positive_rate_delta"
        ),
        _collect_in_feature_order(details).alias("feature_results"),
    )
    return summary.withColumn("degraded", is_degraded(psi_threshold, rate_threshold))


def sweep_drift_thresholds(
    results: DataFrame,
    psi_thresholds: Sequence[float],
    rate_thresholds: Sequence[float],
) -> DataFrame:
    """For each threshold pair, count the drift results triggered by PSI, fraud rate, both or neither."""
    threshold_pairs = [
        {"psi": psi, "rate": rate}
        for psi, rate in product({*psi_thresholds}, {*rate_thresholds})
    ]
    threshold_grid = inline(
        complex_literal(threshold_pairs, "array<struct<psi: double, rate: double>>")
    )
    # Add a null placeholder row so every pair appears even for empty input. It does not affect the counts.
    padded = results.unionByName(
        results.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
    )
    triggers = padded.select("*", threshold_grid).selectExpr(
        "psi AS psi_threshold",
        "rate AS positive_rate_threshold",
        "rows_count",
        "max_feature_psi >= psi AS by_psi",
        "(positive_rate_delta >= rate) IS TRUE AS by_rate",
    )
    psi_triggered = col("by_psi")
    rate_triggered = col("by_rate")
    return triggers.groupBy("psi_threshold", "positive_rate_threshold").agg(
        count_if(psi_triggered & ~rate_triggered).alias("psi_only"),
        count_if(~psi_triggered & rate_triggered).alias("rate_only"),
        count_if(psi_triggered & rate_triggered).alias("both_triggered"),
        count_if(~psi_triggered & ~rate_triggered).alias("stable"),
        F.sum(
            when(psi_triggered | rate_triggered, col("rows_count")).otherwise(0)
        ).alias("degraded_rows"),
    )
