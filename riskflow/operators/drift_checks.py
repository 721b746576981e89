"""Strategies for comparing batches with reference profiles, chosen by the number of references per batch.

Use ``Reference`` for one shared reference, ``compute_pairwise_drift`` for a few per batch, ``SortedBatches`` for many.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
    xxhash64,
)

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.functions.scalars import complex_literal
from riskflow.operators import drift
from riskflow.operators.drift import BIN_COUNT, BATCH_PAIR_KEYS
from riskflow.operators.features import per_feature
from riskflow.operators.joins import GroupSizes, Lookup

FEW_REFERENCES = 4
SHARD_ROWS = 20_000
REFERENCES_PER_LANE = 2_000

_SHARD_KEYS = ("batch_id", "shard")


class Reference:
    """A reference profile inlined as literals, so comparisons take a single scan and no join.

    If the profile is ``None``, every comparison returns an empty DataFrame.
    """

    def __init__(self, profile: dict | None):
        self.profile = profile
        self.batch_id = profile and profile["reference_batch_id"]

    @classmethod
    def of_batch(
        cls, features: DataFrame, batch_id: int | None, bin_count: int = BIN_COUNT
    ) -> "Reference":
        """Profile one batch, reading only its rows."""
        batch_features = features.filter(col("batch_id") == batch_id)
        edge_rows = drift.compute_bin_edges(batch_features, bin_count).collect()
        if not edge_rows or edge_rows[0].empty_features:
            return cls(None)
        profile = edge_rows[0].asDict() | {"reference_batch_id": batch_id}
        proportions = drift.with_bin_proportions(
            cls(profile).ranks(batch_features, ["batch_id"])
        ).select("feature_no", "current_shares")
        return cls(
            profile
            | {"shares": [row.current_shares for row in sorted(proportions.collect())]}
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the profile's fields as literal columns."""
        get_field = (self.profile or {}).get
        return df.withColumns(
            {
                "reference_batch_id": lit(self.batch_id).cast("bigint"),
                "reference_rows": lit(get_field("reference_rows")).cast("bigint"),
                "reference_positive_rate": lit(
                    get_field("reference_positive_rate")
                ).cast("double"),
                "means": complex_literal(get_field("means"), "array<double>"),
                "edges": complex_literal(get_field("edges"), "array<array<double>>"),
                "shares": complex_literal(get_field("shares"), "array<array<double>>"),
            }
        )

    def others(self, features: DataFrame) -> DataFrame:
        """Filter out the reference batch."""
        return features.filter(col("batch_id") != self.batch_id)

    def ranks(self, features: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self.profile:
            return drift.compute_edge_ranks(self.attach(features.limit(0)), keys)
        return drift.compute_edge_ranks(
            self.attach(features), keys, max(map(len, self.profile["edges"])) - 1
        )

    def compare(self, features: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute per-feature drift for each group."""
        return drift.compute_feature_drift(self.attach(self.ranks(features, keys)))

    def compare_batches(self, features: DataFrame) -> DataFrame:
        """Compute per-feature drift for each batch except the reference."""
        return self.compare(self.others(features), ["batch_id"])


def compute_pairwise_drift(
    features: DataFrame, pairs: DataFrame, profiles: Lookup
) -> DataFrame:
    """Feature drift for distinct ``pairs`` of ``batch_id`` and ``reference_batch_id``.

    The edges go to the rows, which are binned once per reference. That suits up to ``FEW_REFERENCES`` per batch.
    """
    edges_lookup = Lookup(
        profiles.attach(pairs.select(*BATCH_PAIR_KEYS), salt_by="batch_id").select(
            *BATCH_PAIR_KEYS, "edges"
        ),
        "batch_id",
    )
    ranks = drift.compute_edge_ranks(
        edges_lookup.attach(features, salt_by="row_id"), BATCH_PAIR_KEYS
    )
    return drift.compute_feature_drift(profiles.attach(ranks, salt_by="batch_id"))


class SortedBatches:
    """Batches split into shards of sorted values, for comparison with many references.

    The input is read once. Each comparison is then a binary search per edge and shard, which avoids rescanning or
    rejoining a large batch for every drift check that uses it.
    """

    def __init__(self, features: DataFrame):
        shard_counts = features.groupBy("batch_id").agg(
            ceil(count("*") / SHARD_ROWS).alias("shards")
        )
        self._sizes = Lookup(shard_counts, "batch_id")
        shard_id = pmod(xxhash64("row_id"), "shards").alias("shard")
        shards = (
            self._sizes.attach(features, salt_by="row_id")
            .groupBy("batch_id", shard_id)
            .agg(
                count("*").alias("size"),
                F.sum("label").alias("frauds"),
                count("label").alias("labelled"),
                per_feature(F.sum).alias("totals"),
                per_feature(lambda name: sort_array(collect_list(name))).alias(
                    "columns"
                ),
            )
        )
        self._shards, metrics = checkpoint_with_metrics(shards, longest=F.max("size"))
        self._longest = metrics["longest"] or 0

    @property
    def ids(self) -> DataFrame:
        return self._sizes.frame.select("batch_id")

    def compare(self, pairs: DataFrame, profiles: Lookup) -> DataFrame:
        """Feature drift for distinct ``pairs`` of ``batch_id`` and ``reference_batch_id``, where both have rows."""
        edge_searches = (
            self._meet(
                profiles.attach(
                    pairs.select(*BATCH_PAIR_KEYS), salt_by="batch_id"
                ).select(*BATCH_PAIR_KEYS, "edges")
            )
            .selectExpr("*", "posexplode_outer(edges) AS (feature_no, own_edges)")
            .selectExpr("*", "posexplode_outer(own_edges) AS (edge_no, edge)")
            .selectExpr(
                "*",
                "columns[feature_no] AS ascending",
                "edge_no = size(own_edges) - 1 AS is_top",
            )
        )

        def sum_over_shards(expression: str) -> Column:
            return expr(f"sum({expression}) FILTER (WHERE is_top)")

        edge_ranks = [
            expr(f"sum(rank) FILTER (WHERE edge_no = {i})")
            for i in range(BIN_COUNT + 1)
        ]
        ranks = (
            _with_rank(edge_searches, self._longest)
            .groupBy(*BATCH_PAIR_KEYS, "feature_no")
            .agg(
                sum_over_shards("size").alias("rows_count"),
                try_divide(
                    sum_over_shards("frauds"), sum_over_shards("labelled")
                ).alias("current_positive_rate"),
                sum_over_shards("size(ascending)").alias("values_count"),
                try_divide(
                    sum_over_shards("totals[feature_no]"),
                    sum_over_shards("size(ascending)"),
                ).alias("current_mean"),
                array_compact(array(*edge_ranks)).alias("ranks"),
            )
        )
        return drift.compute_feature_drift(profiles.attach(ranks, salt_by="batch_id"))

    def _meet(self, pairs_with_edges: DataFrame) -> DataFrame:
        """Join each pair to the shards of its batch.

        To mitigate skew, a batch's references are salted into groups of bounded size and its shards are replicated for
        each salt value (``lane``). This spreads a batch with many drift checks across tasks.
        """
        pairs_with_shard_counts = self._sizes.attach(
            pairs_with_edges, salt_by="reference_batch_id"
        )
        probes = Lookup(
            pairs_with_shard_counts.selectExpr(
                *BATCH_PAIR_KEYS, "edges", "explode(sequence(0L, shards - 1)) AS shard"
            ),
            *_SHARD_KEYS,
        )
        if probes.count <= REFERENCES_PER_LANE:
            return probes.attach(self._shards, salt_by="shard")
        probe_counts = GroupSizes.of(probes.frame, *_SHARD_KEYS)
        num_salts = ceil(col("rows_count") / REFERENCES_PER_LANE)
        salt = pmod(xxhash64(*BATCH_PAIR_KEYS), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_probes = probe_counts.attach(
            probes.frame, salt_by="reference_batch_id"
        ).withColumn("lane", salt)
        replicated_shards = probe_counts.attach(
            self._shards, salt_by="shard"
        ).withColumn("lane", all_salts)
        return salted_probes.join(
            replicated_shards.hint("merge"), [*_SHARD_KEYS, "lane"]
        ).drop("rows_count")


def _with_rank(df: DataFrame, max_shard_size: int) -> DataFrame:
    """Add the ``rank`` of each ``edge`` by binary search over ``ascending``, which has at most ``max_shard_size`` values.

    The loop is unrolled because Spark generates code for column expressions but interprets higher-order functions.
    """
    df = df.withColumn("rank", lit(0))
    for bit in reversed(range(max_shard_size.bit_length())):
        candidate_rank = f"rank + {2**bit}"
        value = f"get(ascending, {candidate_rank} - 1)"
        should_advance = f"IF(is_top, {value} <= edge, {value} < edge)"
        df = df.withColumn(
            "rank", expr(f"IF({should_advance}, {candidate_rank}, rank)")
        )
    return df
