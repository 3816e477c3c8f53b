"""Exact ranks and quantiles for groups that are too large for one task.

Spark's built-in ``percentile`` holds every distinct value of a group in a single task's memory.
This module first counts each distinct value, then buckets the values into bands 0.1% wide. Only
the band totals are sorted per group; values are sorted within their band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.columns import any_of

_BANDS_PER_LOG_UNIT = 1024


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank each distinct value within its group.

    Returns ``keys``, ``value``, its frequency (``copies``), the count of smaller values (``below``)
    and the group's total count (``observations``). Values must be finite; nulls are ignored.
    """
    counts = _count_values(df, keys, value)
    return _rank_within_bands(counts, _band_offsets(counts)).select(
        *_group_key_paths(keys),
        F.col("value").alias(value),
        "copies",
        "below",
        "observations",
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column per keyword, and count ``observations``.

    Values must be finite. Nulls are ignored, so a group with only null values produces no row.
    Null keys form their own group.
    """
    positions = {name: (F.col("observations") - 1) * q for name, q in quantiles.items()}
    counts = _count_values(df, keys, value)
    target_bands = _band_offsets(counts).filter(
        any_of(map(_is_in_band, positions.values()))
    )
    return (
        _rank_within_bands(counts, target_bands)
        .groupBy("grp", "observations")
        .agg(
            *(
                _interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
        .select(*_group_key_paths(keys), "observations", *quantiles)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return ``keys`` and the median as ``output_col``, averaging the middle two for even counts."""
    return exact_quantiles(df, keys, value, **{output_col: 0.5}).drop("observations")


def _count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count rows per group and value. Keys are packed into a struct for null-safe comparison.

    The band column is made non-nullable so that joins cannot push a null filter down here, which
    lets all consumers of these counts reuse one scan.
    """
    group_key = F.struct(*keys) if keys else F.lit(True)
    # Monotonically non-decreasing in the value, with fewer than 1.5 million bands over all doubles.
    band = (F.signum("value") * F.log1p(F.abs("value")) * _BANDS_PER_LOG_UNIT).cast(
        "int"
    )
    return (
        df.groupBy(group_key.alias("grp"), F.col(value).cast("double").alias("value"))
        .agg(F.count(value).alias("copies"))
        .filter(F.col("copies") > 0)
        .withColumn("band", F.coalesce(band, F.lit(0)))
    )


def _band_offsets(counts: DataFrame) -> DataFrame:
    # Sorting on a leading numeric hash is much faster than comparing structs.
    window = Window.partitionBy(F.xxhash64("grp"), "grp")
    band_sizes = counts.groupBy("grp", "band").agg(F.sum("copies").alias("band_size"))
    return band_sizes.withColumns(
        {
            "band_start": F.sum("band_size").over(window.orderBy("band"))
            - F.col("band_size"),
            "observations": F.sum("band_size").over(window),
        }
    )


def _is_in_band(position: Column) -> Column:
    start = F.col("band_start")
    return (F.ceil(position) >= start) & (
        F.floor(position) < start + F.col("band_size")
    )


def _rank_within_bands(counts: DataFrame, bands: DataFrame) -> DataFrame:
    running_count = F.sum("copies").over(
        Window.partitionBy("band", "grp").orderBy("value")
    )
    count_below = F.col("band_start") + running_count - F.col("copies")
    return counts.join(bands, ["band", "grp"]).withColumn("below", count_below)


def _interpolate_quantile(position: Column) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _group_key_paths(keys: Sequence[str]) -> list[str]:
    return [f"grp.{key}" for key in keys]
