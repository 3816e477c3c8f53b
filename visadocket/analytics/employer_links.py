"""Employer entity resolution and hiring-pattern similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.analytics.employers import EMPLOYER_COLUMN
from visadocket.functions.measures import filing_count, filing_total, has_employer
from visadocket.functions.text import empty_to_null
from visadocket.operators.components import connected_components, link_by_shared_key
from visadocket.operators.cosine_neighbours import nearest_neighbours
from visadocket.operators.joins import Lookup
from visadocket.operators.ranking import count_filings
from visadocket.operators.text_similarity import similar_pairs
from visadocket.workspace import materialize


def cluster_names_by_fein(filings: DataFrame) -> DataFrame:
    """Group employer names into connected components linked by shared FEINs (federal tax IDs)."""
    name_fein_counts = materialize(
        filings.filter(has_employer())
        .groupBy(
            F.col(EMPLOYER_COLUMN).alias("node"),
            empty_to_null("employer_fein").alias("tax_number"),
        )
        .agg(filing_count()),
        "tax-numbers",
    )
    components = connected_components(
        link_by_shared_key(name_fein_counts, "node", "tax_number")
    )
    names = (
        name_fein_counts.groupBy("node")
        .agg(filing_total())
        .join(components, "node", "left")
        .withColumn("group_name", F.coalesce("root", "node"))
    )
    group_totals = names.groupBy("group_name").agg(
        F.count("*").alias("group_names"), F.sum("filings").alias("group_filings")
    )
    members = Lookup(group_totals).join(names, ["group_name"])
    return members.select(F.col("node").alias(EMPLOYER_COLUMN), *group_totals.columns)


def find_similar_names(filings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all pairs of normalized names with trigram Jaccard similarity >= ``threshold``."""
    names = filings.select(F.col(EMPLOYER_COLUMN).alias("text")).distinct()
    return similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")


def find_competitors(
    filings: DataFrame, k: int = 5, min_filings: int = 20, quality: float | None = None
) -> DataFrame:
    """Find each employer's ``k`` nearest neighbours by occupation and state distribution.

    Only employers with at least ``min_filings`` filings are included. Results are approximate;
    see :func:`nearest_neighbours` for ``quality``.
    """
    feature_counts = (
        count_filings(
            filings.filter(has_employer()),
            EMPLOYER_COLUMN,
            "soc_code",
            "worksite_state",
        )
        .withColumn("total", F.sum("filings").over(Window.partitionBy(EMPLOYER_COLUMN)))
        .filter(F.col("total") >= min_filings)
        .select(EMPLOYER_COLUMN, F.xxhash64("soc_code", "worksite_state"), "filings")
    )
    neighbours = nearest_neighbours(
        feature_counts.toDF("item", "feature", "count"), k, quality
    )
    return neighbours.toDF(EMPLOYER_COLUMN, "competitor", "similarity")
