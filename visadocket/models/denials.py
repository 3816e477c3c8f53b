"""Predict denial risk from indicators available at filing time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.analytics.outcomes import STATUSES
from visadocket.analytics.wages import UNDERPAID_RATIO
from visadocket.functions.names import is_occupation_code
from visadocket.functions.numbers import finite_or_null
from visadocket.functions.periods import truncate_to_day, days_between
from visadocket.functions.text import normalize_text
from visadocket.functions.wages import annual_wage
from visadocket.models.evaluation import Backtest
from visadocket.workspace import materialize, materialize_with_metrics

# A filing may cover at most three years and be submitted at most six months in advance.
_MAX_TERM_DAYS = 1096
_MAX_LEAD_DAYS = 183


def risk_indicators() -> dict[str, Column]:
    """Return risk indicators by name. Requires ``pay_ratio``, ``term_days`` and ``lead_days``."""
    pay_ratio = F.col("pay_ratio")
    term_days = F.col("term_days")
    return {
        "underpaid": pay_ratio < UNDERPAID_RATIO,
        "far_underpaid": pay_ratio < 0.5,
        "pay_unknown": pay_ratio.isNull(),
        "term_too_long": term_days > _MAX_TERM_DAYS,
        "term_reversed": term_days < 0,
        "term_unknown": term_days.isNull(),
        "start_out_of_range": ~F.col("lead_days").between(0, _MAX_LEAD_DAYS),
        "many_positions": finite_or_null("total_worker_positions") >= 10,
        "no_tax_number": F.isnull("employer_fein"),
        "no_employer": F.isnull("employer_name"),
        "no_worksite": F.isnull("worksite_state"),
        "no_wage_level": F.isnull("pw_wage_level"),
        "bad_code": F.isnull("soc_code") | ~is_occupation_code("soc_code"),
    }


def score_denial_risk(filings: DataFrame, cutoff: date) -> Backtest:
    """Fit a logistic regression to decided filings received before ``cutoff``; score the others.

    Training data is aggregated to one weighted row per combination of indicators and label, so
    solver iterations do not rescan the filings. The metric is the area under the ROC curve.

    Raises:
        ValueError: If no decided filing precedes ``cutoff``.
    """
    flags = {
        name: F.when(expr, 1).otherwise(0) for name, expr in risk_indicators().items()
    }
    decided = _prepare_decided_filings(filings).withColumns(flags)
    is_training = truncate_to_day("received_date") < F.lit(cutoff)
    label = F.col("denied").cast("int").alias("label")
    training, metrics = materialize_with_metrics(
        decided.filter(is_training).groupBy(*flags, label).count(),
        "denials",
        size=F.count("*"),
    )
    if not metrics["size"]:
        raise ValueError(f"There are no decided filings before {cutoff} to learn from")

    features = VectorAssembler(inputCols=list(flags), outputCol="features").transform(
        training
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        features
    )
    # The model cannot be serialized to executors because its training summary holds the session.
    terms = (
        F.col(flag) * float(weight) for flag, weight in zip(flags, model.coefficients)
    )
    risk = (1 / (1 + F.exp(-sum(terms, model.intercept)))).alias("risk")
    scored = decided.filter(~is_training).select("case_number", "denied", risk)
    predictions = materialize(scored, "denial-predictions")
    return Backtest("denial", predictions, {"auc": area_under_curve(predictions)})


def area_under_curve(predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a denied filing scores above a certified one.

    Ties count as half. Only distinct scores are sorted, at most one per combination of indicators.
    """
    denied = F.col("denied")
    certified = F.col("certified")
    score_counts = (
        predictions.groupBy("risk")
        .agg(F.count_if(denied).alias("denied"), F.count_if(~denied).alias("certified"))
        .withColumn(
            "beaten", F.sum(certified).over(Window.orderBy("risk")) - certified / 2
        )
    )
    num_pairs = F.sum(denied).cast("double") * F.sum(certified)
    return score_counts.agg(
        F.try_divide(F.sum(denied * F.col("beaten")), num_pairs)
    ).first()[0]


def _prepare_decided_filings(filings: DataFrame) -> DataFrame:
    """Filter to denied or certified filings and add the label and risk indicator inputs."""
    status = normalize_text("case_status")
    decided_statuses = [
        STATUSES[name] for name in ("denied", "certified", "certified_withdrawn")
    ]
    prevailing_wage = annual_wage(
        "prevailing_wage", "pw_unit_of_pay", fix_biweekly=True
    )
    return filings.filter(status.isin(decided_statuses)).withColumns(
        {
            "denied": status == STATUSES["denied"],
            "pay_ratio": F.try_divide(annual_wage(fix_biweekly=True), prevailing_wage),
            "term_days": days_between("begin_date", "end_date"),
            "lead_days": days_between("received_date", "begin_date"),
        }
    )
