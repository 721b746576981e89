"""Resample a corpus to target source weights using Poisson replication."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    exp,
    floor,
    greatest,
    lit,
    ln,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.functions.scalars import complex_literal
from riskflow.llm.rows import text_or_empty, unnest_columns, nest_columns
from riskflow.operators.joins import Lookup

# Counts more than this many standard deviations from the mean are too unlikely for a 53-bit uniform draw to resolve.
TAIL_STDDEVS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Replicate each document by a Poisson-distributed count so each ``source`` gets its target share in expectation.

    Shares are proportional to ``weights``, and unlisted sources are dropped. Without ``weights``, shares are
    proportional to each source's size raised to ``exponent``. Size is the document count unless ``size`` provides
    another measure, such as a token count. The expected output size is ``epochs`` times the input size. ``annotate``
    adds the source's ``repeat_rate``, a zero-based ``copy_index`` and the ``shuffle_key`` used to sort the result.
    Random draws depend only on ``seed``, ``doc_id`` and ``text``.

    Null is treated as a separate source, and sources of size 0 produce no rows. Null or negative sizes count as 0. Null
    ids and null, empty or long texts are sampled normally. Duplicate rows each get the same number of copies. Empty
    input produces empty output.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    nested_df = nest_columns(
        docs,
        source=struct(col("source").cast("string").alias("name")),
        size=lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0)),
        draw=xxhash64(lit(seed), "doc_id", text_or_empty()),
    )
    with_rates_df = Lookup(
        _compute_sampling_rates(nested_df, weights, exponent, epochs), "source"
    ).attach(nested_df, salt_by="draw")
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    num_copies = poisson_quantile(col("repeat_rate"), uniform).cast("int")
    replicated_df = with_rates_df.select(
        "*",
        posexplode(array_repeat(lit(True), num_copies)).alias("copy_index", "filler"),
    )
    shuffled_df = replicated_df.withColumn(
        "shuffle_key", xxhash64("draw", "copy_index")
    ).orderBy("shuffle_key")
    return (
        unnest_columns(shuffled_df, "repeat_rate", "copy_index", "shuffle_key")
        if annotate
        else unnest_columns(shuffled_df)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. ``mean`` must be positive.

    The sum skips the negligible lower tail, which avoids underflow and keeps evaluation fast for large means.
    """
    tail_width = TAIL_STDDEVS * sqrt(mean)
    min_count = when(mean - tail_width >= 100, floor(mean - tail_width)).otherwise(0)
    log_factorial = (
        min_count * ln(min_count)
        - min_count
        + ln(2 * math.pi * min_count) / 2
        + 1 / (12 * min_count)
    )
    initial_mass = exp(
        when(min_count > 0, min_count * ln(mean) - log_factorial).otherwise(0) - mean
    )

    def make_state(count: Column, mass: Column, cumulative: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), cumulative.alias("cumulative")
        )

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        return when(acc["cumulative"] > probability, acc).otherwise(
            make_state(count, mass, acc["cumulative"] + mass)
        )

    counts = sequence(min_count + 1, ceil(mean + tail_width) + TAIL_STDDEVS)
    return aggregate(
        counts, make_state(min_count, initial_mass, initial_mass), accumulate_cdf
    )["count"]


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    source_sizes = (
        docs.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    )
    if weights is None:
        weight = F.pow("size", lit(exponent))
    else:
        named_weights = {
            name: value for name, value in weights.items() if name is not None
        }
        weight_map = complex_literal(named_weights, "map<string, double>")
        name = col("source.name")
        weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, name)
        )
    weighted_df = source_sizes.withColumn("weight", weight)
    sources, totals = checkpoint_with_metrics(
        weighted_df, size=F.sum("size"), weight=F.sum("weight")
    )
    size_per_weight = (
        epochs * totals["size"] / totals["weight"] if totals["weight"] else 0.0
    )
    rate = col("weight") * size_per_weight / col("size")
    return sources.select("source", rate.alias("repeat_rate")).filter("repeat_rate > 0")
