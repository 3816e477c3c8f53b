"""Suggest occupation codes from job titles.

The model is a decision list stored as a table that maps each phrase (full title, unigram or bigram)
to its most frequent code and a reliability score. A title gets its most reliable phrase's code.
Training and prediction use only aggregations and joins, regardless of code and phrase cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.measures import filing_total, most_frequent_by_filings
from visadocket.functions.names import is_occupation_code
from visadocket.models.evaluation import Backtest
from visadocket.operators.joins import Lookup
from visadocket.operators.ranking import count_filings, first_per_group
from visadocket.workspace import materialize_with_metrics

_TITLE_COLUMN = "job_title_norm"

# Added to a phrase's filing count to avoid overconfident scores for rare phrases.
_RELIABILITY_SMOOTHING = 2


def predict_occupations(filings: DataFrame, fiscal_year: int) -> Backtest:
    """Predict codes from job titles in ``fiscal_year``, training on earlier well-formed codes.

    The metric is accuracy on that year's filings whose actual code is well formed.
    """
    year = F.col("fiscal_year")
    has_title = F.col(_TITLE_COLUMN) != ""
    has_valid_code = is_occupation_code("soc_code")
    rules = learn_rules(
        filings.filter((year < fiscal_year) & has_valid_code & has_title)
    )
    suggestions = suggest_codes(
        filings.filter((year == fiscal_year) & has_title), rules
    )
    is_correct = F.col("soc_code") == F.col("predicted_soc_code")
    predictions, metrics = materialize_with_metrics(
        suggestions.select("case_number", "soc_code", "predicted_soc_code"),
        "occupation-predictions",
        accuracy=F.avg(F.when(has_valid_code, is_correct.cast("int"))),
    )
    return Backtest("occupation", predictions, metrics)


def learn_rules(filings: DataFrame) -> DataFrame:
    """Return one rule per ``phrase``, with its ``predicted_soc_code`` and ``reliability``."""
    reliability = F.max("filings") / (F.sum("filings") + _RELIABILITY_SMOOTHING)
    return (
        _explode_phrases(count_filings(filings, _TITLE_COLUMN, "soc_code"))
        .groupBy("phrase", "soc_code")
        .agg(filing_total())
        .groupBy("phrase")
        .agg(
            most_frequent_by_filings("soc_code").alias("predicted_soc_code"),
            reliability.alias("reliability"),
        )
    )


def suggest_codes(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_soc_code`` to ``filings``, computing it once per distinct title."""
    matches = Lookup(rules).join(
        _explode_phrases(filings.select(_TITLE_COLUMN).distinct()), ["phrase"]
    )
    best_matches = first_per_group(
        matches, [_TITLE_COLUMN], [F.desc("reliability"), "predicted_soc_code"]
    )
    return Lookup(best_matches.select(_TITLE_COLUMN, "predicted_soc_code")).join(
        filings, [_TITLE_COLUMN], "left"
    )


def _explode_phrases(titles: DataFrame) -> DataFrame:
    """Explode titles into one row per phrase. All include the empty phrase as a fallback."""
    words = F.regexp_extract_all(_TITLE_COLUMN, F.lit(r"[\p{L}+#]+"), 0)
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    fallback_and_title = F.array(F.lit(""), F.concat(F.lit("="), _TITLE_COLUMN))
    phrases = F.array_distinct(F.concat(fallback_and_title, "words", bigrams))
    return (
        titles.withColumn("words", words)
        .withColumn("phrase", F.explode(phrases))
        .drop("words")
    )
