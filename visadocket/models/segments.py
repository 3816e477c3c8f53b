"""Segment employers by filing count, median wage and share of out-of-state filings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.measures import filing_count, has_employer
from visadocket.functions.wages import has_plausible_wage
from visadocket.operators.joins import merge_summaries
from visadocket.operators.quantiles import exact_median
from visadocket.workspace import materialize_with_metrics


def segment_employers(
    filings: DataFrame, segments: int = 5, min_filings: int = 5, seed: int = 1
) -> DataFrame:
    """Return the features and k-means ``segment`` of each employer with enough plausible wages."""
    features = {
        "size": F.ln("filings"),
        "pay": F.ln("median_wage"),
        "away": F.col("away_share"),
    }
    employers, stats = materialize_with_metrics(
        _compute_employer_features(filings).filter(F.col("filings") >= min_filings),
        "employer-figures",
        employers=F.count("*"),
        **{f"{name}_mean": F.avg(value) for name, value in features.items()},
        **{
            f"{name}_deviation": F.stddev_pop(value) for name, value in features.items()
        },
    )
    if not stats["employers"]:
        return employers.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_deviation"]
        return (features[name] - mean) / stddev if stddev else F.lit(0.0)

    scaled = employers.withColumn(
        "features", array_to_vector(F.array(*map(standardize, features)))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).drop("features")


def _compute_employer_features(filings: DataFrame) -> DataFrame:
    keys = ["employer_name_norm"]
    offers = filings.filter(has_plausible_wage() & has_employer())
    out_of_state_share = F.count_if(
        F.col("worksite_state") != F.col("employer_state")
    ) / F.count("*")
    counts = offers.groupBy(*keys).agg(
        filing_count(), out_of_state_share.alias("away_share")
    )
    medians = exact_median(offers, keys, "wage_annual_from", "median_wage")
    features = merge_summaries(keys, counts, medians)
    return features.select(*keys, "filings", "median_wage", "away_share")
