"""Parquet I/O for the filing table, including read support for the legacy pandas schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.columns import quoted
from visadocket.functions.numbers import integer_or_null
from visadocket.schema import CLEAN_TYPES, DATE, NUMBER, YEAR, column_for_header
from visadocket.session import session_defaults, use_job_settings

# A fiscal year spans two calendar years, so either year type covers at most two partitions.
YEAR_PARTITIONS = ["fiscal_year", "received_year"]


def write_by_year(filings_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy Parquet partitioned by year and return the written table.

    Rows are rebalanced by year first, so a small partition gets one file instead of one per task
    and a large partition is split into evenly sized files.
    """
    rebalanced_df = filings_df.hint("rebalance", *YEAR_PARTITIONS)
    writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
    with use_job_settings(filings_df.sparkSession):
        writer.parquet(
            path, mode="overwrite", partitionBy=YEAR_PARTITIONS, compression="snappy"
        )
    written_df = filings_df.sparkSession.read.schema(filings_df.schema).parquet(path)
    return written_df.select(*map(quoted, filings_df.columns))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a filing table and conform it to the current column names, types and order.

    Tables written by pandas have uppercase names, nanosecond timestamps and years as floats;
    these are converted. Columns outside the clean table's schema come last, with their types intact.
    """
    with session_defaults(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        df = spark.read.parquet(path)

    source_fields = {
        column_for_header(header): (header, dtype) for header, dtype in df.dtypes
    }
    target_types = {
        name: dtype for name, dtype in CLEAN_TYPES.items() if name in source_fields
    }
    target_types |= {
        name: dtype
        for name, (_, dtype) in source_fields.items()
        if name not in CLEAN_TYPES
    }
    if list(target_types.items()) == df.dtypes:
        return df
    return df.select(
        *(
            _cast_saved_column(*source_fields[name], target_types[name]).alias(name)
            for name in target_types
        )
    )


def _cast_saved_column(header: str, source_type: str, target_type: str) -> Column:
    column = F.col(quoted(header))
    if source_type == target_type:
        return column
    if (source_type, target_type) == ("bigint", DATE):
        microseconds = F.call_function(
            "div", column - F.pmod(column, 1000), F.lit(1000)
        )
        return F.timestamp_add(
            "MICROSECOND", microseconds, F.lit("1970-01-01").cast(DATE)
        )
    if (source_type, target_type) == (NUMBER, YEAR):
        return integer_or_null(column)
    return column.try_cast(target_type)
