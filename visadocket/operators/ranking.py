"""Counts and top-k rankings. Ties are broken by ascending key, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, all_not_null
from visadocket.functions.measures import filing_count


def count_filings(filings: DataFrame, *keys: str) -> DataFrame:
    """Count rows grouped by ``keys`` as ``filings``, excluding rows with a null key."""
    return filings.filter(all_not_null(*keys)).groupBy(*keys).agg(filing_count())


def filing_count_order(*keys: str) -> list[ColumnOrName]:
    """Return the standard ranking order: filing count descending, then ``keys`` ascending."""
    return [F.desc("filings"), *keys]


def add_list_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` and add a 1-based ``list_rank``. The input must fit in a single partition."""
    return df.withColumn("list_rank", F.row_number().over(Window.orderBy(*order_by)))


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a ``list_rank``. Each task emits only its local top ``k``."""
    return add_list_rank(df.orderBy(*order_by).limit(k), order_by)


def top_counts(filings: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent combinations of ``keys``."""
    return top_rows(count_filings(filings, *keys), filing_count_order(*keys), k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``list_rank``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``k``
    rows per group, even for a heavily skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("list_rank", rank).filter(F.col("list_rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1).drop("list_rank")
