"""Train a document quality classifier on a labelled sample and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.llm.subword_model import Example, TrainingConfig, SubwordModel
from visadocket.llm.tasks import (
    WorkerSingleton,
    select_id_and_text,
    sanitize_text,
    release_free_memory,
    limit_arrow_batch_size,
    slice_by_bytes,
    split_text_batches,
)
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.shared_files import open_file, published_file

SAMPLE_DOCS = 6000
SAMPLE_FEATURES = 24_000_000
ACCEPT_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_docs: int = SAMPLE_DOCS,
    max_features: int = SAMPLE_FEATURES,
) -> SubwordModel:
    """Train a classifier on the full text of a bounded sample of labelled documents.

    Features come from the text only. Labels other than 0 and 1, and labels with no matching
    document, are ignored. Conflicting labels resolve to 1. Rows are deduplicated by id. If there
    are no labels, the model scores every document 0.5.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``quality`` columns.
        config: Model and training hyperparameters.
        max_docs: Maximum number of training documents, sampled by a hash of their id.
        max_features: Sampling also stops once the documents' distinct feature counts add up to
            this limit. Each feature takes eight bytes, so this bounds the training task's memory
            even if every text is very large.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    sampled_labels = (
        _deduplicate_labels(labels)
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_docs)
    )
    training_docs = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sample_key, "label")
        .agg(F.max("text").alias("text"))
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            bags = (map(np.ndarray.tobytes, bag) for bag in config.bags(batch["text"]))
            buckets, freqs = zip(*bags)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "buckets": buckets,
                    "shares": freqs,
                }
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SubwordModel.fit(list(_take_examples(batches, max_features)), 2, config)
        weights = {
            "embeddings": [model.embeddings.tobytes()],
            "output": [model.output.tobytes()],
        }
        release_free_memory()
        yield pa.record_batch(weights)

    limit_arrow_batch_size(docs.sparkSession)
    weight_rows = (
        training_docs.mapInArrow(
            featurize, "draw long, label int, buckets binary, shares binary"
        )
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit, "embeddings binary, output binary")
        .collect()
    )
    if not weight_rows:
        return SubwordModel.fit([], 2, config)
    embeddings, output = (
        np.frombuffer(weights, np.float32) for weights in weight_rows[0]
    )
    return SubwordModel(
        config, embeddings.reshape(-1, config.dimension), output.reshape(-1, 2)
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` per row, treating null text as empty."""
    scores = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scores.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def keep_good_documents(
    docs: DataFrame, model: SubwordModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``. Keeps all columns and does not shuffle."""
    return docs.filter(_score_column(docs, model) >= threshold)


def acceptance_by_label(
    docs: DataFrame, labels: DataFrame, model: SubwordModel
) -> DataFrame:
    """Return the row count (``documents``) and acceptance rate (``accepted``) per ``label``.

    On held-out labels, this estimates the filter's false negative and false positive rates.
    Labels are cleaned as in training, and every labelled row of ``docs`` is counted.
    """
    labelled_docs = docs.select("doc_id", "text").join(
        _deduplicate_labels(labels), "doc_id"
    )
    is_accepted = (
        (_score_column(docs, model) >= ACCEPT_THRESHOLD)
        .cast("int")
        .alias("is_accepted")
    )
    return (
        labelled_docs.select("label", is_accepted)
        .groupBy("label")
        .agg(F.count("*").alias("documents"), F.avg("is_accepted").alias("accepted"))
    )


def save_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Save a model to a single file for reuse on other corpora.

    Raises:
        FileExistsError: If ``path`` exists.
    """
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    with published_file(fs.uri(path)) as stream:
        stream.write(model.to_bytes())


def load_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a model written by :func:`save_model`."""
    with open_file(FileSystem(spark, path).uri(path)) as stream:
        return SubwordModel.from_bytes(stream.read())


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label")
    )


def _score_column(docs: DataFrame, model: SubwordModel) -> Column:
    config = model.recipe
    weights = (model.embeddings, model.output)
    scorer = WorkerSingleton(
        docs.sparkSession, lambda arrays: SubwordModel(config, *arrays), weights
    )

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [
            scorer.get().probabilities(texts[rows])[:, 1]
            for rows in slice_by_bytes(texts)
        ]
        return pa.array(np.concatenate(scores))

    limit_arrow_batch_size(docs.sparkSession)
    return quality_score(sanitize_text("text"))


def _take_examples(
    batches: Iterator[pa.RecordBatch], feature_budget: int
) -> Iterator[Example]:
    """Yield examples in order until their total feature count reaches ``feature_budget``."""
    for batch in batches:
        for label, buckets, freqs in zip(
            batch["label"], batch["buckets"], batch["shares"]
        ):
            if feature_budget > 0:
                buckets = np.frombuffer(buckets.as_py(), np.int32)
                feature_budget -= len(buckets)
                yield Example(
                    buckets, np.frombuffer(freqs.as_py(), np.float32), label.as_py()
                )
