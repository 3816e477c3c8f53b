"""Test workbook reading and cleaning. Invalid files are synthetic and deliberately corrupted."""

import io
import random
import re
from collections import Counter
from datetime import datetime
from zipfile import ZipFile, is_zipfile

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, make_df, tuples
from tests.xlsx_files import build_row_xml, table, text, build_workbook
from visadocket.plans import cleaning, quality, streams
from visadocket.plans.duckdb_sql import query_sql
from visadocket.schema import CLEAN_TYPES, FILING_TYPES, ID
from visadocket.sources import workbooks
from visadocket.sources.csv_table import read_csv
from visadocket.sources.xlsx import FirstSheet

VALID_WORKBOOK = table(
    [" case_number ", "DECISION_DATE", "Note", "note", ""], ["A", "1/2/2024"], ["N/A"]
)
FILES = {
    1: VALID_WORKBOOK,
    2: VALID_WORKBOOK[:-40],
    3: b"<html>The download has expired.</html>",
    4: table(["JOB_TITLE", "job_title "], ["x", "y"]),
    5: build_workbook(
        build_row_xml(text("CASE_NUMBER")), build_row_xml(text("lost")), "<row><c>"
    ),
    6: build_workbook(),
    7: table(
        ["JOB_TITLE", "DECISION_DATE", "CASE_NUMBER"],
        ["later download", "2024-01-02", "A"],
    ),
    8: b"",
}


@pytest.fixture
def archive_dir(tmp_path):
    files = [
        {
            "workbook_id": workbook_id,
            "release_id": 1,
            "file_name": "../_a.xlsx",
            "file_bytes": content,
        }
        for workbook_id, content in FILES.items()
    ]
    write_table(tmp_path, "workbooks", files)
    write_table(tmp_path, "releases", [{"release_id": 1, "source_tag": "Q1"}])
    return str(tmp_path)


def read_cell_texts(content):
    sheet = FirstSheet(content)
    return [
        (row_no, {col: sheet.text(cells[col]) for col in cells})
        for row_no, cells in sheet.rows()
    ]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (text(" 02139\n"), " 02139\n"),
        ('<c t="s"><v>0</v></c>', "rich text"),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', "ab"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="str"><f>"1.0"</f><v>1.0</v></c>', "1.0"),
        ("<c><f>50*2</f><v>100.0</v></c>", "100"),
        ('<c s="3"><v>45.80</v></c>', "45.80"),
        ('<c s="1"><v>45200</v></c>', "2023-10-01 00:00:00"),
        ('<c s="2"><v>45200.999999</v></c>', "2023-10-02 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1e30</v></c>', None),
        ('<c t="d"><v>2023-10-01T08:30:00Z</v></c>', "2023-10-01 08:30:00"),
    ],
)
def test_converts_cell_to_text(cell, expected):
    shared_strings = [
        "<r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh>"
    ]
    assert read_cell_texts(
        build_workbook(build_row_xml(cell), shared=shared_strings)
    ) == [(1, {1: expected})]


def test_supports_1904_date_system():
    content = build_workbook(build_row_xml('<c s="1"><v>1.5</v></c>'), from_1904=True)
    assert read_cell_texts(content) == [(1, {1: "1904-01-02 12:00:00"})]


def test_sparse_sheet_preserves_row_and_column_positions():
    sparse_row = build_row_xml('<c r="AB7"><v>1</v></c>', "<c><v>2</v></c>", number=7)
    content = build_workbook(
        build_row_xml('<c s="1"/>', text("")), sparse_row, build_row_xml(text("x"))
    )
    assert read_cell_texts(content) == [(7, {28: "1", 29: "2"}), (8, {1: "x"})]


def test_strings_longer_than_read_buffer_are_not_truncated():
    long_texts = [f"{number} " * 20_000 for number in range(3)]
    rows = (
        build_row_xml(f'<c t="s"><v>{i}</v></c>', text(value))
        for i, value in enumerate(long_texts)
    )
    content = build_workbook(*rows, shared=[f"<t>{value}</t>" for value in long_texts])
    assert read_cell_texts(content) == [
        (n, {1: value, 2: value}) for n, value in enumerate(long_texts, 1)
    ]


def test_corrupt_files_are_read_or_rejected_without_raising(spark):
    rng = random.Random(5)
    contents = [
        build_workbook(build_row_xml(text("x"), number=10**30)),
        build_workbook(build_row_xml('<c t="s"><v>9</v></c>')),
    ]
    for _ in range(500):
        corrupted = bytearray(VALID_WORKBOOK)
        corrupted[rng.randrange(len(VALID_WORKBOOK))] = rng.randrange(256)
        contents.append(bytes(corrupted))
    files = make_df(
        spark, {"content": "binary"}, ({"content": content} for content in contents)
    )
    statuses = Counter(
        tuples(workbooks.audit_headers(workbooks.decode_workbooks(files)), "status")
    )
    assert (statuses.keys(), statuses.total()) == (
        {("ok",), ("unreadable",)},
        len(contents),
    )


def test_reads_all_rows_of_sheet_spanning_multiple_batches(spark):
    content = table(["CASE_NUMBER"], *([str(row_no)] for row_no in range(2, 25_001)))
    files = make_df(
        spark, {"id": ID, "content": "binary"}, [{"id": 1, "content": content}]
    )
    rows = workbooks.sheet_rows(workbooks.decode_workbooks(files))
    assert rows.filter("case_number = string(sheet_row)").count() == 24_999


def test_rejected_files_are_skipped_without_failing(spark, archive_dir):
    rows = cleaning.read_workbooks(spark, archive_dir)
    assert tuples(rows, "workbook_id", "sheet_row", "case_number", "decision_date") == [
        (1, 2, "A", "1/2/2024"),
        (1, 3, None, None),
        (7, 2, "A", "2024-01-02"),
    ]


def test_header_audit(spark, archive_dir):
    audit = quality.workbook_header_audit(spark, archive_dir)
    audit_columns = (
        "status",
        "data_rows",
        "array_size(missing_columns)",
        "extra_columns",
    )
    assert tuples(audit, "workbook_id", *audit_columns) == [
        (1, "ok", 2, 36, ["NOTE"]),
        (2, "unreadable", None, None, None),
        (3, "unreadable", None, None, None),
        (4, "clash", 1, 37, []),
        (5, "unreadable", None, None, None),
        (6, "ok", 0, 38, []),
        (7, "ok", 1, 35, []),
        (8, "unreadable", None, None, None),
    ]


def test_cleaning_writes_both_formats_and_rejected_workbooks(
    spark, archive_dir, tmp_path
):
    output_dir = tmp_path / "clean"
    cleaned = cleaning.clean_workbooks(spark, archive_dir, str(output_dir))
    assert cleaned.dtypes == list(CLEAN_TYPES.items())
    assert tuples(
        cleaned, "case_number", "job_title", "primary_date", "source_tag"
    ) == [
        (None, None, None, "Q1"),
        ("A", "later download", datetime(2024, 1, 2), "Q1"),
    ]
    csv_filings = read_csv(
        spark, str(output_dir / "stored_filings.csv"), dict(cleaned.dtypes)
    )
    assert tuples(csv_filings) == tuples(cleaned)
    rejected = spark.read.parquet(str(output_dir / "rejected_workbooks.parquet"))
    assert tuples(rejected.filter("reason != ''"), "workbook_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (8,),
    ]


def test_tagged_source_reads_each_file_once_including_empty_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Q1"):
        workbooks.read_tagged_files(spark, [("Q1", str(tmp_path))])
    (tmp_path / "100% done é.xlsx").write_bytes(VALID_WORKBOOK)
    (tmp_path / "empty one.xlsx").write_bytes(b"")
    decoded = workbooks.decode_workbooks(
        workbooks.read_tagged_files(spark, [("Q1", str(tmp_path))])
    )
    audit = workbooks.audit_headers(decoded)
    assert tuples(audit, "source_tag", "status") == [("Q1", "ok"), ("Q1", "unreadable")]


def test_reads_all_non_empty_sample_rows(spark, sample_dir):
    expected = {}
    for file in pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist():
        if is_zipfile(content := io.BytesIO(file["file_bytes"])):
            with ZipFile(content) as archive:
                rels_xml = archive.read("xl/_rels/workbook.xml.rels").decode()
                sheet = archive.read(
                    "xl/" + re.search(r'"rId1".*?Target="(.*?)"', rels_xml)[1]
                )
            rows = re.findall(r'<row r="(?!1").*?</row>', sheet.decode(), re.DOTALL)
            expected[file["workbook_id"]] = sum(
                bool(re.search("[^>]</[vt]>", r)) for r in rows
            )
    audit = quality.workbook_header_audit(spark, sample_dir).filter(
        "status != 'unreadable'"
    )
    assert dict(tuples(audit, "workbook_id", "data_rows")) == expected


def test_cleaned_and_streamed_sample_workbooks_match_release_row_sql(
    spark, sample_dir, tmp_path
):
    files = pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist()
    release_id_by_workbook = {file["workbook_id"]: file["release_id"] for file in files}
    release_rows = [
        {
            **row.asDict(),
            "release_id": release_id_by_workbook[row.workbook_id],
            "row_id": row.workbook_id * 10**7 + row.sheet_row,
        }
        for row in cleaning.read_workbooks(spark, sample_dir).collect()
    ]
    write_table(tmp_path, "release_rows", release_rows)
    write_table(
        tmp_path,
        "releases",
        pq.read_table(f"{sample_dir}/releases.parquet").to_pylist(),
    )

    cleaned = cleaning.clean_workbooks(spark, sample_dir)
    assert_matches_sql(cleaned, str(tmp_path), query_sql("clean_releases"))
    streamed = streams.stream_workbook_ingest(spark, sample_dir).selectExpr(
        "workbook_id * 10000000 + sheet_row AS row_id",
        "* EXCEPT (workbook_id, sheet_row)",
    )
    conformed_sql = (
        f"SELECT * EXCLUDE (source_tag) FROM ({query_sql('conform_release_rows')})"
    )
    assert_matches_sql(streamed, str(tmp_path), conformed_sql)


@pytest.mark.parametrize(
    "query",
    [cleaning.read_workbooks, cleaning.clean_workbooks, streams.stream_workbook_ingest],
)
def test_empty_archive_returns_empty_dataframe(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert set(FILING_TYPES) < set(result.columns)
    assert result.isEmpty()
