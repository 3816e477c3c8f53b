"""Read and write UTF-8 CSV with a header, quotes escaped by doubling and nulls as empty fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from visadocket.operators.conform import cast_cells
from visadocket.schema import TEXT, to_ddl
from visadocket.session import use_job_settings

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "partitionOverwriteMode": "static",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV part files, preserving whitespace and line breaks in values."""
    writer = df.write.partitionBy(*partition_by).options(**_DIALECT, **_WRITE_OPTIONS)
    with use_job_settings(df.sparkSession):
        writer.csv(path, mode="overwrite")


def read_csv_cells(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read raw values from CSV files that share a header. Quoted fields may span lines."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, enforceSchema=False, **_DIALECT
    )


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read CSV files and cast to ``types``. The header must match its columns exactly."""
    return cast_cells(
        read_csv_cells(spark, path, to_ddl(dict.fromkeys(types, TEXT))), types
    )
