"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, generate_text
from tests.support import tuples


def write_corpus(spark, data_dir, doc_rows, label_rows):
    make_documents_df(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int").coalesce(
        1
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("labelled", [True, False])
def test_filters_deduplicates_and_packs_documents(spark, tmp_path, labelled):
    clean_rows = [(n, generate_text(n, 120)) for n in range(40)]
    # Deliberately corrupted text.
    corrupt_rows = [
        (n, generate_text(n, 120).replace(" ", "%%% | ")) for n in range(40, 70)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1]),
        (101, f"{clean_rows[1][1]} anberco"),
        clean_rows[2],
        (None, generate_text(99, 120)),
    ]
    blank_rows = [] if labelled else [(200, None), (201, ""), (202, " ")]
    label_rows = [(n, int(n < 40)) for n in range(70) if labelled]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + corrupt_rows + duplicate_rows + blank_rows,
        label_rows,
    )
    expected_ids = [
        None,
        *range(1, 40 if labelled else 70),
        100,
        *([] if labelled else [201]),
    ]
    assert tuples(corpus_pipeline.run(spark, data_dir), "doc_id") == list(
        zip(expected_ids)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
