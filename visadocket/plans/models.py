"""Model estimates and predictions. Holdout metrics are logged and saved to ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visadocket.models.denials import score_denial_risk
from visadocket.models.forecast import forecast_filings
from visadocket.models.occupations import predict_occupations
from visadocket.models.segments import segment_employers
from visadocket.models.wages import predict_wages, state_premiums
from visadocket.sources.tables import load_filings


def wage_model(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int = 2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the wage of each filing in a fiscal year using a model trained on earlier years."""
    return predict_wages(load_filings(spark, data_dir), fiscal_year).report(output_dir)


def state_wage_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's wage premium, controlling for occupation mix."""
    return state_premiums(load_filings(spark, data_dir))


def occupation_from_job_title(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int = 2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict occupation codes from a fiscal year's job titles, for imputing missing codes."""
    return predict_occupations(load_filings(spark, data_dir), fiscal_year).report(
        output_dir
    )


def denial_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the denial risk and actual outcome of each filing received on or after ``cutoff``."""
    return score_denial_risk(load_filings(spark, data_dir), cutoff).report(output_dir)


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into five segments by size, wages and share of out-of-state work."""
    return segment_employers(load_filings(spark, data_dir))


def monthly_filing_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Return a 12-month forecast of filings per state alongside the actual counts."""
    return forecast_filings(load_filings(spark, data_dir), start).report(output_dir)
