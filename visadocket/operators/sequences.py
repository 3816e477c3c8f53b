"""Gap filling for ordered series, and ``lag`` for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.workspace import materialize


def fill_gaps(
    df: DataFrame, key: str, period_col: str, count_col: str, periods: Column
) -> DataFrame:
    """Return one row per ``key`` and element of the ``periods`` array, zero-filling missing counts.

    ``df`` must have at most one row per key and period, so the number of calendar periods bounds
    the size of each key's series.
    """
    count_map = F.map_from_entries(
        F.collect_list(F.struct(period_col, count_col))
    ).alias("known")
    return (
        df.groupBy(key)
        .agg(count_map)
        .withColumn("periods", periods)
        .withColumn(period_col, F.explode("periods"))
        .select(
            key,
            period_col,
            F.zeroifnull(F.try_element_at("known", period_col)).alias(count_col),
        )
    )


def add_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row in the group, or null for the first row.

    Rows are range-partitioned by ``keys`` and ``order_by``, which spreads a skewed group across
    partitions. Each partition is then sorted independently, together with a copy of the previous
    partition's last row. ``order_by`` must be unique within a group.

    Args:
        df: The rows of all groups.
        keys: The grouping columns.
        order_by: The columns to sort each group by, ascending.
        num_partitions: The number of range partitions; by default Spark picks it by data size.
    """
    sort_cols = [*keys, *order_by]
    ranged_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols
    )
    # Range boundaries are sampled, so materialize the partition IDs before relying on them.
    partitioned_df = materialize(
        ranged_df.withColumn("slice", F.spark_partition_id()), "slices"
    )

    row_struct = F.struct(*df.columns)
    next_partition_id = F.lead("slice").over(Window.orderBy("slice"))
    boundary_rows = (
        partitioned_df.groupBy("slice")
        .agg(F.max_by(row_struct, F.struct(*sort_cols)).alias("last_row"))
        .select(
            "last_row.*", next_partition_id.alias("slice"), F.lit(True).alias("is_copy")
        )
    )
    window = Window.partitionBy("slice", *keys).orderBy(*order_by)
    return (
        partitioned_df.withColumn("is_copy", F.lit(False))
        .unionByName(boundary_rows)
        .withColumn("previous", F.lag(row_struct).over(window))
        .filter(~F.col("is_copy"))
        .drop("slice", "is_copy")
    )
