"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from riskflow.frames import alias_columns
from riskflow.operators import joins


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as text, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def text_digest() -> Column:
    """Return a 16-byte digest of the ``text`` column, to shuffle in place of the full text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return df.select(struct("*").alias("row"), *alias_columns(temp_cols))


def unnest_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, which replace any fields with the same name."""
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_cols), *added_cols
    )


def bounded_sample(df: DataFrame, num_rows: int, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` of the ``num_rows`` rows in ``df``, selected and ordered by a hash of ``keys``."""
    sample_hash = xxhash64(lit("sample"), *keys)
    return (
        df.filter(pmod(sample_hash, lit(max(num_rows, 1))) < 2 * limit)
        .orderBy(sample_hash)
        .limit(limit)
    )


def salted_join(
    df: DataFrame,
    num_rows: int,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that grows with the corpus, salting skewed keys with too many rows for one task."""
    if num_rows <= joins.ROWS_PER_TASK:
        return df.join(lookup_df.hint("merge"), join_key, how)
    return joins.salted_join(df, lookup_df, [join_key], salt_by, how)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans of the given kinds as comma-separated ``kind:start:end``, sorted by start, then ``kinds`` order."""

    def to_sortable_struct(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            span["start"].alias("start"), kind_rank.alias("place"), label.alias("label")
        )

    selected = F.filter(spans, lambda span: span["kind"].isin(*kinds))
    return array_join(sort_array(transform(selected, to_sortable_struct))["label"], ",")
