"""Corpus preprocessing pipeline: filter, deduplicate and pack documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``. The first three return a subset of ``docs`` with all
columns preserved, and treat null text as empty. The second stage also removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from visadocket.llm.exact_dedup import drop_exact_duplicates
from visadocket.llm.jaccard_join import JaccardJoin
from visadocket.llm.quality import keep_good_documents
from visadocket.llm.queries import packing_report, quality_model
from visadocket.llm.tables import read_corpus_table
from visadocket.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return keep_good_documents(docs, quality_model(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (word 5-gram Jaccard >= 0.8)."""
    return JaccardJoin().drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 2048 tokens."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
