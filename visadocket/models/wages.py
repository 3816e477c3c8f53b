"""Linear models of log annual wage.

Filings with identical features are averaged first and weighted by their count. This gives the same
fit as training on individual filings, while the training set barely grows with the input.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, all_not_null
from visadocket.functions.measures import filing_count, filing_total
from visadocket.functions.names import extract_naics_sector
from visadocket.functions.text import normalize_text, null_to_empty
from visadocket.functions.wages import has_plausible_wage
from visadocket.models.evaluation import Backtest
from visadocket.operators.joins import Lookup
from visadocket.operators.quantiles import exact_median
from visadocket.workspace import materialize_with_metrics, run_concurrently

# Keep all features. Spark solves for a few thousand in one pass and iterates beyond that.
_MAX_FEATURES = 2**31 - 1


def predict_wages(filings: DataFrame, fiscal_year: int) -> Backtest:
    """Predict a fiscal year's wages from occupation, state, skill level, industry and trend.

    The metrics are the mean absolute log error of the model and of a training-median baseline.

    Raises:
        ValueError: If no earlier year has a plausible wage.
    """
    wage = F.col("wage_annual_from")
    years_ahead = F.col("years_ahead")
    sector = extract_naics_sector("naics_code").alias("sector")
    offers = filings.filter(has_plausible_wage()).select(
        "case_number",
        wage,
        F.struct("soc_code", "worksite_state", "pw_wage_level", sector).alias("job"),
        (F.col("fiscal_year") - fiscal_year).alias("years_ahead"),
    )
    (groups, _), baseline = run_concurrently(
        filings.sparkSession,
        lambda: _mean_log_wages(offers, "job", "years_ahead"),
        exact_median(
            offers.filter(years_ahead < 0), [], "wage_annual_from", "wage"
        ).first,
    )
    if baseline is None:
        raise ValueError(
            f"There are no wages before fiscal year {fiscal_year} to learn from"
        )

    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="effects", vocabSize=_MAX_FEATURES
        ),
        VectorAssembler(inputCols=["effects", "years_ahead"], outputCol="features"),
        LinearRegression(labelCol="log_wage", weightCol="filings", regParam=0.003),
    ]
    groups = groups.withColumn("traits", _job_features())
    model = Pipeline(stages=stages).fit(groups.filter(years_ahead < 0))
    scored_jobs = model.transform(groups.filter(years_ahead == 0).drop("log_wage"))
    wage_lookup = Lookup(
        scored_jobs.select("job", F.exp("prediction").alias("predicted_wage"))
    )
    predictions, metrics = materialize_with_metrics(
        wage_lookup.join(offers.filter(years_ahead == 0), ["job"]).drop(
            "job", "years_ahead"
        ),
        "wage-predictions",
        log_error=F.avg(F.abs(F.ln(F.col("predicted_wage") / wage))),
        baseline_log_error=F.avg(F.abs(F.ln(baseline.wage / wage))),
    )
    return Backtest("wage", predictions, metrics)


def state_premiums(filings: DataFrame) -> DataFrame:
    """Estimate each state's wage multiplier, controlling for occupation.

    Log wages are fitted as an occupation effect plus a state effect. One pseudo-observation per
    state, with no occupation and a log wage of zero, adds an L2 penalty on the state effect and
    makes the solution unique.
    """
    keys = ("soc_code", "worksite_state")
    groups, num_groups = _mean_log_wages(
        filings.filter(all_not_null(*keys) & has_plausible_wage()), *keys
    )
    state = _categorical_feature("state", "worksite_state")
    occupation = _categorical_feature("occupation", "soc_code")
    states = groups.groupBy("worksite_state").agg(
        filing_total(), F.array(state).alias("traits")
    )
    if not num_groups:
        return states.select(
            "worksite_state", "filings", F.lit(1.0).alias("wage_factor")
        )

    observations = groups.select(
        F.array(state, occupation).alias("traits"), "log_wage", "filings"
    )
    penalties = states.select("traits", F.lit(0.0), F.lit(1))
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES
        ),
        LinearRegression(
            labelCol="log_wage",
            weightCol="filings",
            fitIntercept=False,
            tol=1e-14,
            maxIter=1000,
        ),
    ]
    effects = (
        Pipeline(stages=stages).fit(observations.union(penalties)).transform(states)
    )
    # At the optimum the state effects sum to zero. The loss is flattest in that direction, so
    # centring removes the main error of the iterative solver used for large feature sets.
    centred = F.col("prediction") - effects.agg(F.avg("prediction")).scalar()
    return effects.select(
        "worksite_state", "filings", F.exp(centred).alias("wage_factor")
    )


def _job_features() -> Column:
    """Build job features with several SOC levels, so rare or unseen codes fall back to a parent."""
    occupation = F.trim("job.soc_code")
    return F.array(
        _categorical_feature("speciality", occupation),
        _categorical_feature("occupation", occupation.substr(1, 7)),
        _categorical_feature("occupation_family", occupation.substr(1, 6)),
        _categorical_feature("occupation_group", occupation.substr(1, 2)),
        _categorical_feature("state", normalize_text("job.worksite_state")),
        _categorical_feature("level", normalize_text("job.pw_wage_level")),
        _categorical_feature("sector", "job.sector"),
    )


def _categorical_feature(name: str, value: ColumnOrName) -> Column:
    return F.concat(F.lit(f"{name}="), null_to_empty(value))


def _mean_log_wages(filings: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    mean_log_wage = F.avg(F.ln("wage_annual_from")).alias("log_wage")
    aggregated = filings.groupBy(*keys).agg(mean_log_wage, filing_count())
    groups, metrics = materialize_with_metrics(aggregated, "wages", cells=F.count("*"))
    return groups, metrics["cells"]
