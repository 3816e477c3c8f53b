"""Skew-resistant joins using broadcasts, Bloom filters and salting."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.columns import null_safe_join_condition
from visadocket.workspace import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.visadocket.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
ROWS_PER_SLICE = 1_000_000
_HASH_ENTRY_BYTES = 48
_FILTER_WORD_BYTES = _HASH_ENTRY_BYTES + 16
_FILTER_BITS_PER_KEY = 4


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size in bytes of a row with these columns."""
    return F.octet_length(F.to_json(F.struct(*columns))) + _HASH_ENTRY_BYTES


def can_broadcast(spark: SparkSession, total_bytes: int) -> bool:
    """Check whether a table's total :func:`estimate_row_bytes` is within the broadcast limit."""
    return total_bytes <= _broadcast_limit(spark)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    This avoids shuffling most rows when the join keys are too large to broadcast. A Bloom filter
    is broadcast instead, as a table of 64-bit words sized within the broadcast limit. A saturated
    filter only adds false positives to the first DataFrame.

    Args:
        df: Must contain all columns of ``keys``, with the same types. Matching is null-safe.
        keys: A DataFrame containing only the key columns.
        key_bytes: The total :func:`estimate_row_bytes` of ``keys``, used to size the filter.
    """
    filter_bytes = min(key_bytes // 4, _broadcast_limit(df.sparkSession))
    word_index = F.pmod(
        F.xxhash64(*keys.columns), max(filter_bytes // _FILTER_WORD_BYTES, 1)
    )
    hashes = (
        F.xxhash64(*keys.columns, F.lit(seed)) for seed in range(_FILTER_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, F.pmod(h, 64).cast("int")) for h in hashes
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed_df.filter(cond).drop(*bloom_df.columns)
        for cond in (may_match, ~may_match)
    )


class Lookup:
    """A materialized lookup table that picks a skew-safe join strategy from its measured size.

    Any ``aggregates`` are computed in the same pass, and their results are stored in ``figures``.
    """

    def __init__(self, table: DataFrame, **aggregates: Column) -> None:
        self.table, self.figures = materialize_with_metrics(
            table,
            "lookup",
            total_bytes=F.sum(estimate_row_bytes(table.columns)),
            **aggregates,
        )
        self.is_empty = self.figures["total_bytes"] is None
        self._fits = can_broadcast(table.sparkSession, self.figures["total_bytes"] or 0)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small enough, else a sort-merge hint."""
        return self.table.hint("broadcast" if self._fits else "merge")

    def candidates(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``df`` to a superset of the matching rows, so a selective join shuffles less."""
        if self._fits:
            return df
        return split_by_keys(
            df, self.table.select(*keys), self.figures["total_bytes"] or 0
        )[0]

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner or left join ``df`` to the table, by broadcast if it fits and by salting otherwise.

        Broadcasting avoids shuffling ``df``. Streaming input is never salted, because the
        micro-batch size bounds the number of rows per key.
        """
        if self._fits or df.isStreaming:
            return df.join(self.hinted(), list(keys), how)
        return salted_join(df, self.table, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    spread_by: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join that splits each hot key of ``df`` into salt buckets.

    The salt is a hash of the ``spread_by`` column or, by default, of the source partition ID, which
    is stable across task retries and distributes even identical rows. Only lookup rows with hot
    keys are replicated, once per bucket. There is at most one hot key per ``rows_per_slice`` rows,
    and Spark auto-broadcasts the hot key table based on its materialized size. Neither side of the
    main join is broadcast.
    """
    buckets = F.ceil(F.count("*") / rows_per_slice).alias("_slices")
    hot_keys = materialize(
        df.groupBy(*keys).agg(buckets).filter(F.col("_slices") > 1), "hot-keys"
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        is_hot_key = null_safe_join_condition("side", "hot", keys)
        joined_df = side_df.alias("side").join(
            hot_keys.alias("hot"), is_hot_key, "left"
        )
        return joined_df.select("side.*", salt.alias("_salt"))

    salted_df = add_salt(
        df, F.pmod(F.xxhash64(spread_by or F.spark_partition_id()), num_buckets)
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries that have one row per key, like a full outer join in a single shuffle.

    Key matching is null-safe. If ``keys`` is empty, the result has exactly one row.
    """
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    aggregates = [
        F.max(name).alias(name) for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*aggregates)
