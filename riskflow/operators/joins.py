"""Lookup joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 1_000_000
MAX_SALTED_KEYS = 100_000
LISTED_KEYS = 1_000


class Lookup:
    """A checkpointed lookup table with one or a few rows per key. Its estimated size determines the join strategy.

    Additional metrics can be computed in the same pass and read from ``measured``.
    """

    def __init__(self, df: DataFrame, *keys: str, **metrics: Column):
        row_bytes = expr("octet_length(string(struct(*)))") + 16 * len(df.columns)
        self.frame, self.measured = checkpoint_with_metrics(
            df, rows=count("*"), bytes=F.sum(row_bytes), **metrics
        )
        self.keys = list(keys)
        self.count = self.measured["rows"]

    def attach(self, df: DataFrame, how: str = "inner", *, salt_by: str) -> DataFrame:
        """Join the lookup to ``df``. Broadcast it if small enough; otherwise salt hot keys using ``salt_by``."""
        if (self.measured["bytes"] or 0) <= BROADCAST_BYTES:
            return df.join(broadcast(self.frame), self.keys, how)
        return salted_join(df, self.frame, self.keys, salt_by, how)


class GroupSizes(Lookup):
    """A lookup of ``rows_count`` per group that also exposes the ``total`` row count and ``largest`` group size."""

    def __init__(self, sizes: DataFrame, *keys: str):
        super().__init__(
            sizes, *keys, total=F.sum("rows_count"), largest=F.max("rows_count")
        )
        self.total = self.measured["total"] or 0
        self.largest = self.measured["largest"] or 0

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "GroupSizes":
        return cls(df.groupBy(*keys).agg(count("*").alias("rows_count")), *keys)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Perform a salted shuffle join, spreading each hot key across tasks in proportion to its row count.

    The hot key list is broadcast and capped at ``MAX_SALTED_KEYS`` hashes. All other keys join unsalted; each has
    at most ``ROWS_PER_TASK`` rows or at most ``1 / MAX_SALTED_KEYS`` of all rows.
    """
    key_hash = xxhash64(*keys)
    salt_counts = df.groupBy(key_hash.alias("_key")).agg(
        ceil(count("*") / ROWS_PER_TASK).alias("_ways")
    )
    hot_keys = broadcast(
        checkpoint(
            salt_counts.filter("_ways > 1")
            .orderBy(desc("_ways"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    num_salts = coalesce("_ways", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_ways")

    salted_df = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def is_in_ids(key: str, ids: Iterable[int]) -> Column:
    """Build an ``IN`` predicate on an integer column that can be pushed down for file skipping."""
    return expr(
        f"{key} IN ({', '.join(f'{id_value:d}L' for id_value in ids) or 'NULL'})"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``, using an ``IN`` filter for small key sets, else a semi join."""
    distinct_keys = keys_df.select(key).dropna().distinct()
    key_rows = distinct_keys.orderBy(key).limit(LISTED_KEYS + 1).collect()
    if len(key_rows) <= LISTED_KEYS:
        return df.filter(is_in_ids(key, (row[key] for row in key_rows)))
    return Lookup(distinct_keys, key).attach(df, "left_semi", salt_by=salt_by)
