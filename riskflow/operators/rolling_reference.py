"""Replay of feeds in which every drifted batch becomes the reference for subsequent batches.

Which batch pairs must be compared depends on earlier verdicts, so the replay looks sequential. It is solved by
fixed-point iteration instead. Each candidate reference is compared with the next few batches. All feeds are then
replayed in parallel, in segments of bounded length, with unknown verdicts estimated. The estimated pairs are compared,
each segment's initial reference is updated, and the replay repeats until no estimates are needed. Every iteration
resolves at least the first unresolved step of each feed. In practice, replays from different initial references
converge quickly, so a few iterations are enough. Converged feeds are excluded from later iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    map_from_entries,
    nullif,
    sequence,
    struct,
    when,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import union_all
from riskflow.operators.drift import BATCH_PAIR_KEYS
from riskflow.operators.joins import Lookup
from riskflow.operators.ordered import PRECEDING_FRAME, Running, with_running_aggregates

LOOKAHEAD = 12
SEGMENT_BATCHES = 512

_SEGMENT_KEYS = ["client_id", "segment"]
_STEP_COLUMNS = ["batch_id", "place", "eligible"]

# The active reference batch before each step of a segment, and after the last step.
_REFERENCE_PATH_EXPR = """aggregate(steps, array(entry), (path, step) -> array_append(path, IF(
    step.eligible AND (
        element_at(path, -1) IS NULL OR coalesce(step.known[element_at(path, -1)].degraded, step.guess)
    ),
    step.batch_id,
    element_at(path, -1)
)))"""

_EXPLODE_STEPS_EXPR = """inline(transform(steps, (step, no) -> struct(
    step.batch_id AS batch_id,
    step.place AS place,
    step.eligible AS eligible,
    path[no] AS reference_batch_id,
    step.known[path[no]] AS verdict,
    path[no + 1] <=> step.batch_id AS becomes_reference
)))"""


def replay(batches: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replay each client's ``batches`` in ``created_at`` order. Only ``eligible`` batches can become the reference.

    ``compare`` returns ``max_feature_psi`` and ``degraded`` for pairs of ``batch_id`` and ``reference_batch_id``.
    """

    def compute_verdicts(pairs_df: DataFrame) -> DataFrame:
        compared_df = compare(pairs_df).select(
            *BATCH_PAIR_KEYS, struct("max_feature_psi", "degraded").alias("verdict")
        )
        return checkpoint(
            compared_df.join(
                pairs_df.select(*BATCH_PAIR_KEYS, *_SEGMENT_KEYS), BATCH_PAIR_KEYS
            )
        )

    numbered_df = with_running_aggregates(
        batches, ["client_id"], ["created_at", "batch_id"], place=Running.count()
    )
    position = col("place")
    segment = floor(position / SEGMENT_BATCHES).alias("segment")
    null_reference = lit(None).cast("bigint").alias("entry")
    steps_df = checkpoint(
        numbered_df.select("client_id", segment, *_STEP_COLUMNS, null_reference)
    )
    lookahead_df = steps_df.filter("eligible").select(
        "client_id",
        col("batch_id").alias("reference_batch_id"),
        explode(sequence(position + 1, position + LOOKAHEAD)).alias("place"),
    )
    verdicts_df = compute_verdicts(
        checkpoint(lookahead_df.join(steps_df, ["client_id", "place"]))
    )
    is_estimated = expr("reference_batch_id IS NOT NULL AND verdict IS NULL")
    is_unresolved = is_estimated | expr("NOT entry <=> next_entry")
    converged_dfs = []
    while True:
        metric_exprs = {
            "guessed": count_if(is_estimated),
            "open": count_if(is_unresolved),
        }
        replayed_df, metrics = checkpoint_with_metrics(
            _replay_segments(steps_df, verdicts_df), **metric_exprs
        )
        if not metrics["open"]:
            result_df = union_all([replayed_df, *converged_dfs])
            return result_df.select(
                "batch_id",
                "client_id",
                "reference_batch_id",
                "verdict.*",
                "becomes_reference",
            )
        unresolved_feeds = Lookup(
            replayed_df.filter(is_unresolved).select("client_id").distinct(),
            "client_id",
        )
        converged_dfs.append(
            unresolved_feeds.attach(replayed_df, "left_anti", salt_by="batch_id")
        )
        replayed_df, verdicts_df = (
            unresolved_feeds.attach(df, "left_semi", salt_by="batch_id")
            for df in (replayed_df, verdicts_df)
        )
        steps_df = replayed_df.selectExpr(
            *_SEGMENT_KEYS, *_STEP_COLUMNS, "next_entry AS entry"
        )
        if metrics["guessed"]:
            verdicts_df = verdicts_df.unionByName(
                compute_verdicts(replayed_df.filter(is_estimated))
            )


def _replay_segments(steps_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Replay each segment from its initial reference, ``entry``, and derive ``next_entry`` from preceding segments.

    An unknown verdict is estimated as the batch's most common known verdict.
    """
    verdict_entry = when(isnotnull("verdict"), struct("reference_batch_id", "verdict"))
    per_batch_df = (
        union_all([steps_df, verdicts_df])
        .repartition(*_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "batch_id")
        .agg(
            *(F.max(name).alias(name) for name in ("place", "eligible", "entry")),
            map_from_entries(collect_list(verdict_entry)).alias("known"),
            expr("avg(int(verdict.degraded)) > 0.5 AS guess"),
        )
    )
    unsorted_steps = collect_list(struct(*_STEP_COLUMNS, "known", "guess"))
    sorted_steps = array_sort(
        unsorted_steps, lambda left, right: (left.place - right.place).cast("int")
    )
    segments_df = per_batch_df.groupBy(*_SEGMENT_KEYS).agg(
        sorted_steps.alias("steps"), F.max("entry").alias("entry")
    )
    paths_df = checkpoint(segments_df.withColumn("path", expr(_REFERENCE_PATH_EXPR)))

    updated_reference = nullif(element_at("path", -1), "entry")
    preceding_segments = (
        Window.partitionBy("client_id").orderBy("segment").rowsBetween(*PRECEDING_FRAME)
    )
    next_entries_df = paths_df.select(
        *_SEGMENT_KEYS,
        last(updated_reference, ignorenulls=True)
        .over(preceding_segments)
        .alias("next_entry"),
    )
    return paths_df.join(next_entries_df, _SEGMENT_KEYS).selectExpr(
        *_SEGMENT_KEYS, "entry", "next_entry", _EXPLODE_STEPS_EXPR
    )
