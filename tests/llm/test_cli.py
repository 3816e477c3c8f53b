"""Tests for the corpus CLI, including chained commands. All texts and chat turns are synthetic."""

import numpy as np
import pytest

from tests.llm.support import make_documents_df, get_reference_token_ids, generate_text
from tests.support import tuples
from visadocket.llm import cli, queries
from visadocket.llm.token_store import read_token_store
from visadocket.llm.tokenization import tokenizer_path


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on a DataFrame or path and returns the output path."""

    def run_command(command, source, *options):
        output_path = str(tmp_path / command)
        if not isinstance(source, str):
            source.write.parquet(source := f"{output_path}-input")
        cli.main([command, source, output_path, *map(str, options)])
        return output_path

    return run_command


def test_saved_model_filters_new_corpus(spark, tmp_path, run, capsys):
    def make_corpus_df(doc_ids):
        # Every other text is deliberately corrupted.
        return make_documents_df(
            spark,
            [
                (n, generate_text(n, 40).replace(" ", ["$ | ", " "][n % 2]))
                for n in doc_ids
            ],
        )

    labels_path = str(tmp_path / "labels")
    spark.range(60).selectExpr("id AS doc_id", "id % 2 AS quality").write.parquet(
        labels_path
    )
    model_path = run(
        "train-quality", make_corpus_df(range(60)), "--labels", labels_path
    )
    printed_rows = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [cells[1::2] for cells in printed_rows if len(cells) > 1] == [
        ["label", "accepted"],
        ["0", "0.0"],
        ["1", "1.0"],
    ]
    filtered_df = spark.read.parquet(
        run("filter-quality", make_corpus_df(range(100, 106)), "--model", model_path)
    )
    assert tuples(filtered_df, "doc_id") == [(101,), (103,), (105,)]


def test_deduplicates_and_packs_documents(spark, run):
    first_text = generate_text(1, 50)
    second_text = generate_text(2, 20)
    docs = make_documents_df(
        spark,
        [(1, first_text), (2, first_text), (3, f"{first_text} more"), (4, second_text)],
    )
    deduped_path = run("drop-near-copies", run("drop-copies", docs))
    options = (
        "--tokenizer",
        tokenizer_path(queries.BYTE_BPE),
        "--end-id",
        9,
        "--capacity",
        512,
    )
    (sequence,) = spark.read.parquet(run("pack", deduped_path, *options)).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [2, 4]
    expected = [
        *get_reference_token_ids(first_text),
        9,
        *get_reference_token_ids(second_text),
        9,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected


def test_counts_stores_and_aligns_tokens(spark, run):
    text = generate_text(0, 9)
    docs = make_documents_df(spark, [(1, text)])
    token_ids = get_reference_token_ids(text)
    byte_bpe_options = ("--tokenizer", tokenizer_path(queries.BYTE_BPE))
    counts = spark.read.parquet(run("count-tokens", docs, *byte_bpe_options))
    assert tuples(counts) == [(1, len(text), len(token_ids))]
    stored_df = read_token_store(
        spark, run("store-tokens", docs, *byte_bpe_options, "--end-id", 9)
    )
    assert np.frombuffer(stored_df.first().ids, "<u4").tolist() == [*token_ids, 9]
    pieces_path = run(
        "align-pieces", docs, "--tokenizer", tokenizer_path(queries.PIECE_BPE)
    )
    assert spark.read.parquet(pieces_path).first().byte_offsets[-1] == len(text)


def test_pages_round_trip_through_warc(spark, run):
    pages = spark.sql(
        "SELECT 1L AS page_id, 'http://example.org/' AS url, '<p>' AS html"
    )
    records = spark.read.parquet(run("read-warc", run("write-warc", pages)))
    assert tuples(records, "page_id", "payload", "problem") == [(1, b"<p>", None)]


def test_clusters_vectors_by_cosine_threshold(spark, run):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, -0.25])]
    vectors = spark.createDataFrame(rows, ["vec_id", "embedding"]).coalesce(1)
    components = spark.read.parquet(run("link-vectors", vectors, "--threshold", 0.99))
    assert tuples(components, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_formats_chats_without_overwriting_existing_output(spark, run):
    rows = [
        (1, 0, 0, seq, "delta", "assistant", text)
        for seq, text in enumerate(["o", "k"])
    ]
    events = spark.createDataFrame(
        rows, "conv_id turn message seq kind role text".split()
    )
    output_path = run("format-chats", events.coalesce(1))
    with pytest.raises(SystemExit, match="exists already"):
        run("format-chats", f"{output_path}-input")
    assert (
        spark.read.parquet(output_path).first().formatted
        == "### assistant:\nok</turn>\n"
    )
