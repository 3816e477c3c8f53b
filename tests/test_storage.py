"""Test Parquet and CSV storage: round trips, fallbacks and legacy formats."""

import csv
import io
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, filings, make_df, sort_rows, tuples
from visadocket.operators.conform import cast_cells
from visadocket.plans import storage
from visadocket.plans.catalog import named_queries
from visadocket.plans.duckdb_sql import query_sql
from visadocket.schema import CELL_TYPES, ID, TEXT
from visadocket.sources.csv_table import read_csv, read_csv_cells, write_csv
from visadocket.sources.parquet_table import read_parquet, write_by_year
from visadocket.sources.shared_files import published_file
from visadocket.sources.tables import load_filings
from visadocket.workspace import generate_scratch_path

ROWS = [
    {
        "case_number": "007",
        "received_date": datetime(2023, 10, 1, 8),
        "prevailing_wage": 1e21,
    },
    {"case_number": None, "job_title": ' a,"b"\\\n'},
]


def load_csv_texts(spark, data_dir, *csv_texts):
    files = [
        {"file_id": n, "file_name": "a", "file_text": text}
        for n, text in enumerate(csv_texts)
    ]
    write_table(data_dir, "csv_files", files)
    return storage.load_csv_fallback(spark, str(data_dir))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text('a ,"\\\r\n\t#\0﻿é', min_size=1), min_size=40, max_size=80))
def test_csv_round_trip_preserves_arbitrary_text(spark, values):
    path = generate_scratch_path(spark, "csv")
    df = make_df(
        spark, {"a": TEXT, "b": TEXT}, ({"a": value, "b": value} for value in values)
    )
    write_csv(df, path)
    assert tuples(read_csv_cells(spark, path)) == sort_rows(zip(values, values))


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {"a": TEXT, "b": TEXT}).collect()


def test_load_filings_prefers_parquet_over_csv_and_raises_on_corruption(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_filings(spark, str(tmp_path))

    source_df = filings(spark, ROWS)
    write_csv(source_df, str(tmp_path / "stored_filings.csv"))
    loaded_df = load_filings(spark, str(tmp_path))
    assert (loaded_df.dtypes, tuples(loaded_df)) == (
        source_df.dtypes,
        tuples(source_df),
    )

    write_table(tmp_path, "stored_filings", ROWS[:1])
    assert load_filings(spark, str(tmp_path)).count() == 1

    # Write invalid bytes to simulate a corrupt file.
    (tmp_path / "stored_filings.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="(?i)footer"):
        load_filings(spark, str(tmp_path))


def test_write_by_year_overwrites_all_partitions_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "table")
    write_by_year(filings(spark, [{"received_date": datetime(1999, 1, 1)}]), path)
    source_df = filings(spark, ROWS)
    for written_df in (write_by_year(source_df, path), read_parquet(spark, path)):
        assert (written_df.dtypes, tuples(written_df)) == (
            source_df.dtypes,
            tuples(source_df),
        )


def test_write_by_year_writes_one_file_per_small_partition(spark, tmp_path):
    write_by_year(filings(spark, ROWS * 20).repartition(8), str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) == 2


@pytest.mark.parametrize(
    "name", ["csv_round_trip", "dashboard_report", "year_partitioned_store"]
)
def test_queries_accept_year_partitioned_store_as_data_dir(
    spark, tiny_dir, tmp_path, name
):
    storage.year_partitioned_store(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        named_queries()[name](spark, str(tmp_path)), tiny_dir, query_sql(name)
    )


def test_load_filings_reads_legacy_pandas_parquet(spark, tmp_path):
    timestamps = [
        "2024-03-10 02:30:00.000001999",
        "1969-12-31 23:59:59.999999500",
        None,
    ]
    date_columns = {
        "RECEIVED_DATE": pd.to_datetime(timestamps),
        "FISCAL_YEAR": [2024, 1970, None],
    }
    legacy_pdf = pd.DataFrame({**date_columns, "SOURCE": "Q1"})
    legacy_pdf.to_parquet(tmp_path / "old.parquet", index=False)
    loaded_df = load_filings(spark, str(tmp_path), "old")
    assert tuples(
        loaded_df, "received_date", "fiscal_year", "typeof(fiscal_year)", "source_tag"
    ) == [
        (None, None, "int", "Q1"),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), 1970, "int", "Q1"),
        (datetime(2024, 3, 10, 2, 30, 0, 1), 2024, "int", "Q1"),
    ]


def test_csv_fallback_parses_each_file_with_its_own_header(spark, tmp_path):
    loaded_df = load_csv_texts(
        spark,
        tmp_path,
        '﻿JOB_TITLE,SOURCE,EXTRA\r\n"a, ""b""\r\nc\\",Q1,x\r\n\r\n,N/A,\r\n',
        '"SOURCE",JOB_TITLE\n"", 007 ',
        "SOURCE,JOB_TITLE\n",
        "",
    )
    assert tuples(
        loaded_df, "file_id", "record_no", "job_title", "source_tag", "job_title_norm"
    ) == [
        (0, 1, 'a, "b"\r\nc\\', "Q1", 'A, "B" C\\'),
        (0, 2, None, None, ""),
        (1, 1, " 007 ", None, "007"),
    ]


def test_csv_fallback_backfills_derived_columns_per_file(spark, tmp_path):
    header = "END_DATE,RECEIVED_YEAR,RECEIVED_MONTH,FISCAL_YEAR\n"
    loaded_df = load_csv_texts(
        spark,
        tmp_path,
        "END_DATE,WORKSITE_CITY\n2023-10-05,Austin\n",
        header + "2023-10-05,,,2001.5\n2023-10-05,2001.0,saved,\n",
        header + "2023-10-05,N/A,saved,2001\n",
        "END_DATE,PRIMARY_DATE\n2023-10-05,\n2023-10-05,2020-01-01\n",
    )
    columns = ("year(primary_date)", "received_year", "received_month", "fiscal_year")
    assert tuples(loaded_df, "file_id", "record_no", *columns) == [
        (0, 1, 2023, 2023, "2023-10", 2024),
        (1, 1, 2023, None, None, 2024),
        (1, 2, 2023, 2001, "saved", 2024),
        (2, 1, 2023, 2023, "2023-10", 2001),
        (3, 1, None, None, None, None),
        (3, 2, 2020, 2020, "2020-01", 2020),
    ]
    assert loaded_df.where("worksite_location IS NOT NULL").isEmpty()


def test_csv_fallback_matches_python_csv_reader_on_sample_files(spark, sample_dir):
    records = [
        {name.lower(): cell for name, cell in record.items()}
        | {**file, "record_no": record_no}
        for file in pq.read_table(f"{sample_dir}/csv_files.parquet").to_pylist()
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(file["file_text"], "")), 1
        )
    ]
    expected_df = cast_cells(
        make_df(spark, {"file_id": ID, "record_no": ID, **CELL_TYPES}, records)
    )
    loaded_df = storage.load_csv_fallback(spark, sample_dir)
    assert tuples(loaded_df, *expected_df.columns) == tuples(expected_df)


def test_large_csv_is_parsed_once_into_multiple_row_groups(spark, tmp_path):
    csv_path = tmp_path / "stored_filings.csv"
    csv_path.write_text(
        "CASE_NUMBER,END_DATE\n" + "".join(f"{n},1/2/2024\n" for n in range(50_000))
    )
    loaded_df = load_filings(spark, str(tmp_path))
    csv_path.write_text("")
    assert loaded_df.where("fiscal_year = 2024").count() == 50_000
    assert (
        sum(pq.read_metadata(file).num_row_groups for file in loaded_df.inputFiles())
        > 3
    )


def test_failed_write_preserves_published_file_and_removes_temp_file(tmp_path):
    uri = (tmp_path / "part").as_uri()
    with published_file(uri) as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError), published_file(uri) as stream:
        stream.write(b"ha")
        raise RuntimeError("simulated crash")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"whole"
    }


def test_csv_fallback_returns_no_rows_without_files(spark, empty_dir):
    assert storage.load_csv_fallback(spark, empty_dir).isEmpty()
