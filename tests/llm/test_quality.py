"""Tests for the quality classifier: held-out accuracy, label leakage and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import tuples
from visadocket.llm import quality, queries
from visadocket.llm.subword_model import TrainingConfig, SubwordModel
from visadocket.llm.tables import read_corpus_table


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 40).replace(" ", "$$$ | ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    scores_pdf = scores.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    acceptance_rates = (
        scores_pdf[scores_pdf.held_out].groupby("quality").predicted.mean()
    )
    assert acceptance_rates[1] >= 0.98
    assert acceptance_rates[0] <= 0.1


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tiny_dir):
    docs, original_labels = (
        read_corpus_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_labels = original_labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    baseline_model = queries.quality_model(docs, original_labels)
    retrained_model = queries.quality_model(docs.repartition(3), flipped_labels)
    assert np.array_equal(baseline_model.embeddings, retrained_model.embeddings)


def test_scores_match_softmax_of_mean_embeddings():
    rng = np.random.default_rng(0)
    config = TrainingConfig(bucket_bits=10)
    model = SubwordModel(config, rng.normal(size=(1024, 8)), rng.normal(size=(8, 3)))
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    mean_embeddings = [
        weights @ model.embeddings[buckets] for buckets, weights in config.bags(texts)
    ]
    exp_logits = np.exp(mean_embeddings @ model.output)
    assert model.probabilities(texts) == pytest.approx(
        exp_logits / exp_logits.sum(axis=1)[:, None], rel=1e-5
    )


def test_handles_edge_case_documents_and_labels(spark):
    train_rows = [
        (n, generate_text(n, 40) if n % 2 else junk(n)) for n in range(100, 160)
    ]
    corrupt_tail_text = f"{generate_text(0, 20_000)} {' '.join(map(junk, range(6000)))}"
    docs = make_documents_df(
        spark,
        [
            *train_rows,
            *train_rows[:4],
            *enumerate(EDGE_CASE_TEXTS),
            (None, corrupt_tail_text),
        ],
    )
    label_rows = [(n, n % 2) for n, _ in train_rows]
    label_rows += [(101, 0), (0, 0), (1, None), (2, 7), (None, 1), (9999, 1)]
    model = quality.train_quality_model(docs, labels(spark, label_rows))
    scores = tuples(quality.score_quality(docs, model))
    assert len(scores) == docs.count()
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert scores[0][::2] == (None, 0)
    assert scores[1][1] == scores[2][1]

    filtered_df = quality.keep_good_documents(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "score") for doc_id, _, predicted in scores if predicted
    ]
    assert all(
        predicted == doc_id % 2 for doc_id, _, predicted in scores[1:] if doc_id >= 100
    )


def test_accepts_all_documents_when_labels_are_empty(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    model = quality.train_quality_model(docs, labels(spark, []))
    assert tuples(quality.score_quality(docs, model)) == [(1, 0.5, 1), (2, 0.5, 1)]
    assert quality.score_quality(make_documents_df(spark, []), model).isEmpty()


def test_saved_model_preserves_config_and_is_not_overwritten(spark, tmp_path):
    rng = np.random.default_rng(0)
    config = TrainingConfig(bucket_bits=10, char_ngrams=(3, 5))
    model = SubwordModel(config, rng.normal(size=(1024, 8)), rng.normal(size=(8, 2)))
    path = str(tmp_path / "my models" / "quality.npz")
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    quality.save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        quality.save_model(spark, SubwordModel.fit([], 2, config), path)
    loaded_model = quality.load_model(spark, path)
    assert loaded_model.recipe == config
    assert np.array_equal(loaded_model.probabilities(texts), model.probabilities(texts))
