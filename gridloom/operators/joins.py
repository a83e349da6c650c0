"""Broadcast and salted lookup joins for data with skewed join keys."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
)
from pyspark.sql.types import ArrayType, NumericType

from gridloom.operators.relational import explode_values, get_shuffle_partitions
from gridloom.workspace import materialize

# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 250
_SALTS_PER_PARTITION = 4
_STREAM_SALTS = 16


def _fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's uncompressed size is within the broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = " + ".join([f"{8 * len(table.columns)}L", *length_exprs])
    return (
        threshold >= 0
        and (table.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= threshold
    )


class Lookup:
    """A materialized, size-checked lookup table with few rows per key, such as file headers.

    A table within the broadcast threshold is broadcast, so the fact table is not shuffled. Larger
    tables use a shuffle join, with each hot key salted in proportion to its row count.
    ``is_stored`` skips materialization for a DataFrame that is already a plain scan. ``is_bounded``
    marks a table that stays small for any input, which is broadcast without a size check.
    """

    def __init__(
        self, df: DataFrame, is_stored: bool = False, is_bounded: bool = False
    ):
        self.rows = df if is_stored else materialize(df)
        self.is_small = is_bounded or _fits_broadcast(self.rows)

    def derive(self, df: DataFrame) -> "Lookup":
        """Wrap ``df`` without a size check. It must be derived from this table and no larger."""
        derived = copy(self)
        derived.rows = df
        return derived

    def apply_to_all(self, facts_df: DataFrame) -> DataFrame:
        """Cross join ``facts_df`` with the lookup table, e.g. to apply a setting to all nodes."""
        if self.is_small:
            # Inline the table as a literal so it reaches every task without an extra stage per plan.
            (rows_json,) = self.rows.selectExpr(
                "to_json(collect_list(struct(*)))"
            ).first()
            records = from_json(lit(rows_json), ArrayType(self.rows.schema))
            return facts_df.select("*", inline(records))
        keyed_df, lookup_df = (
            explode_values(df, "everyone", [0]) for df in (facts_df, self.rows)
        )
        return (
            self.derive(lookup_df)
            .attach_to(keyed_df, ["everyone"], facts_df.columns)
            .drop("everyone")
        )

    def attach_to(
        self,
        facts_df: DataFrame,
        on: Sequence[str],
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join the lookup table to ``facts_df``, whose ``salt_by`` columns vary within a join key."""
        on = list(on)
        if self.is_small:
            return facts_df.join(broadcast(self.rows), on, how)
        dfs = (facts_df, self.rows)
        if facts_df.isStreaming:
            left_df, right_df = (
                df.withColumn("salts", lit(_STREAM_SALTS)) for df in dfs
            )
        else:
            key_counts_df = facts_df.groupBy(*on).agg(count("*").alias("n_rows"))
            hot_keys_df = materialize(_compute_hot_key_salts(key_counts_df, on))
            left_df, right_df = (_with_salt_counts(df, hot_keys_df, on) for df in dfs)
        return _join_by_salt(left_df, right_df, on, salt_by, how)


def _compute_hot_key_salts(key_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hottest keys with their ``salts`` count, capped based on the partition count."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(
        key_counts_df.sparkSession
    )
    hot_keys_df = key_counts_df.filter(f"n_rows > {_ROWS_PER_SALT}")
    salts_expr = f"int(least(ceil(n_rows / {_ROWS_PER_SALT}), {max_salts})) AS salts"
    return (
        hot_keys_df.orderBy(desc("n_rows"), *keys)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(*keys, salts_expr)
    )


def _with_salt_counts(df: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.join(broadcast(hot), list(on), "left").fillna(1, ["salts"])


def _join_by_salt(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted_df = facts_df.withColumn("salt", pmod(F.hash(*salt_by), "salts")).drop(
        "salts"
    )
    replicated_df = lookup_df.withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    ).drop("salts")
    # Force a sort-merge join. Otherwise Spark uses the compressed size and might still broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    key_counts_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run the salted join of a large :class:`Lookup` using precomputed key counts.

    ``key_counts_df`` is a materialized table with the ``n_rows`` of ``facts_df`` for each possible
    hot key. It does not affect the result, and avoids a second pass over ``facts_df``.
    """
    hot_keys_df = _compute_hot_key_salts(key_counts_df, on)
    return _join_by_salt(
        _with_salt_counts(facts_df, hot_keys_df, on),
        _with_salt_counts(lookup_df, hot_keys_df, on),
        on,
        salt_by,
        how,
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    is_bounded: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``facts_df`` through a single-use :class:`Lookup`."""
    return Lookup(lookup_df, is_bounded=is_bounded).attach_to(
        facts_df, on, salt_by, how
    )
