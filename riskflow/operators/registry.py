"""Champion selection: a model is promoted if its metric isn't NaN and exceeds that of every earlier registration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, min_by, struct, unix_micros

from riskflow.frames import with_costly_columns
from riskflow.functions.addresses import format_model_version, parse_version_number
from riskflow.functions.scalars import complex_literal, bisect_array, null_if_nan
from riskflow.operators.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    Running,
    join_as_of,
    with_running_aggregates,
)

REGISTRATION_ORDER = ("created_at", "model_id")
INLINED_REIGNS = 1_000


def champion(models: DataFrame) -> Row:
    """Return the champion's ``model_version`` and ``training_batch_id``, both ``None`` if there is no champion."""
    ranked_df = models.filter("NOT isnan(primary_metric)").orderBy(
        desc("primary_metric"), *REGISTRATION_ORDER
    )
    best_model = ranked_df.select("model_version", "training_batch_id").first()
    return best_model or Row(model_version=None, training_batch_id=None)


def first_registered(value: Column | str) -> Column:
    """Build an aggregate that selects ``value`` from the earliest registered model."""
    return min_by(value, struct(*REGISTRATION_ORDER))


def with_status(models: DataFrame) -> DataFrame:
    """Add ``registration_no``, ``metric_to_beat``, ``promoted``, ``status`` and the total ``registrations`` count."""
    metric = null_if_nan("primary_metric")
    ranked_df = with_running_aggregates(
        models,
        [],
        REGISTRATION_ORDER,
        registration_no=Running.count(),
        metric_to_beat=Running(F.max, metric, PRECEDING_FRAME),
        top_metric=Running(F.max, metric, UNBOUNDED_FRAME),
        registrations=Running.count(UNBOUNDED_FRAME),
    )
    return ranked_df.selectExpr(
        "* EXCEPT (top_metric)",
        "NOT isnan(primary_metric) AND (primary_metric > metric_to_beat) IS NOT FALSE AS promoted",
        "IF(promoted, IF(primary_metric = top_metric, 'best', 'archived'), 'validated') AS status",
    )


def rank_models(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``with_status`` to only the columns that identify and rank a model, plus any ``extra_cols``."""
    model_cols = ("model_version", "training_batch_id", "primary_metric", *extra_cols)
    return with_status(models.select(*REGISTRATION_ORDER, *model_cols))


def get_promoted_models(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``rank_models`` rows for the current champion and all previous ones."""
    return rank_models(models, *extra_cols).filter("promoted")


def build_champion_timeline(models: DataFrame) -> DataFrame:
    """Return each champion's validity interval, from its registration to that of its successor."""
    champions_df = with_running_aggregates(
        get_promoted_models(models),
        [],
        [desc("registration_no")],
        successor=Running(
            F.max,
            expr("struct(-registration_no AS rank, registration_no, created_at)"),
            PRECEDING_FRAME,
        ),
        reigns_left=Running.count(),
        reigns=Running.count(UNBOUNDED_FRAME),
    )
    return champions_df.selectExpr(
        "model_version",
        "int(reigns - reigns_left + 1) AS reign_no",
        "training_batch_id",
        "primary_metric",
        "created_at AS valid_from",
        "successor.created_at AS valid_to",
        "primary_metric - metric_to_beat AS metric_gain",
        "coalesce(successor.registration_no - 1, registrations) - registration_no AS challengers",
    )


class ChampionLookup:
    """Point-in-time lookup of the champion model for any number of events.

    Each champion must outperform all earlier models, so there are usually few enough to inline as a literal, which
    avoids shuffling the events. Above ``INLINED_REIGNS``, the lookup falls back to an as-of join.
    """

    _ORDER = ("since", "model_id")

    def __init__(self, models: DataFrame):
        self._frame = get_promoted_models(models, "model_path").selectExpr(
            "unix_micros(created_at) AS since",
            "model_id",
            "model_version",
            "training_batch_id",
            "model_path",
        )
        self._listed = (
            self._frame.orderBy(*self._ORDER).limit(INLINED_REIGNS + 1).collect()
        )

    def attach(self, events: DataFrame, time_col: str, event_id_col: str) -> DataFrame:
        """Add ``champion``, the active model as of each event's ``time_col``, or null before the first promotion.

        ``champion.since`` is in microseconds.
        """
        if len(self._listed) > INLINED_REIGNS:
            timestamped_df = events.withColumn("_at", unix_micros(time_col))
            joined_df = join_as_of(
                timestamped_df, self._frame, [], ["_at", event_id_col], self._ORDER
            )
            return joined_df.drop("_at").withColumnRenamed("state", "champion")
        start_times = complex_literal(
            [row.since for row in self._listed], "array<bigint>"
        )
        champions = complex_literal(
            [row.asDict() for row in self._listed],
            f"array<{self._frame.schema.simpleString()}>",
        )
        insertion_point = bisect_array(
            start_times, lambda start_time: start_time <= unix_micros(time_col)
        )
        return with_costly_columns(
            events, {"champion": get(champions, insertion_point - 1)}
        )


def with_new_versions(
    new_models: DataFrame, order: Sequence[str], existing_versions: DataFrame
) -> DataFrame:
    """Assign each new model a ``model_version`` in ``order``, continuing from the highest in ``existing_versions``."""
    max_version = (
        existing_versions.agg(F.max(parse_version_number("model_version"))).first()[0]
        or 0
    )
    numbered_df = with_running_aggregates(new_models, [], order, place=Running.count())
    return numbered_df.withColumn(
        "model_version", format_model_version(col("place") + max_version)
    ).drop("place")
