"""Group free-text job titles into families.

Rules expand abbreviations and strip seniority. Roles are distinguished from team names using the
data: a canonical title is a phrase that appears often enough as a standalone title. For example,
'Sr. Software Engr II, Payments' and 'Payments - Software Engineer' both map to SOFTWARE ENGINEER.
A word such as LEAD is treated as a rank prefix only if the title also appears without a prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null
from visadocket.functions.names import split_job_title, strip_rank_prefix
from visadocket.operators.joins import Lookup
from visadocket.operators.ranking import count_filings, first_per_group
from visadocket.workspace import materialize

_TITLE_COLUMN = "job_title_norm"


def assign_title_families(filings: DataFrame, min_filings: int = 3) -> DataFrame:
    """Map each non-empty normalized title to a ``family``, with filing counts for both.

    A canonical title matching an entire title part is preferred, then the longest match anywhere
    in the title, with ties broken by frequency. Unmatched titles fall back to their first part.
    """
    title_counts = count_filings(filings, _TITLE_COLUMN).withColumn(
        "parts", split_job_title(_TITLE_COLUMN)
    )
    titles = materialize(title_counts, "titles").filter(F.col(_TITLE_COLUMN) != "")
    canonical_lookup = Lookup(_find_canonical_titles(titles, min_filings))

    is_canonical = all_not_null("support")
    length_or_position = F.when(is_canonical, -F.col("word_count")).otherwise(
        F.col("part_no")
    )
    sort_order = [
        ~is_canonical,
        F.desc("is_part"),
        length_or_position,
        F.desc("support"),
    ]
    phrases = canonical_lookup.join(
        _extract_candidate_phrases(titles, canonical_lookup.table), ["phrase"], "left"
    )
    candidates = phrases.filter(F.col("is_fallback") | is_canonical)
    best_matches = first_per_group(candidates, [_TITLE_COLUMN], [*sort_order, "phrase"])
    assignments = materialize(
        best_matches.select(_TITLE_COLUMN, F.col("phrase").alias("family"), "filings"),
        "families",
    )

    family_totals = assignments.groupBy("family").agg(
        F.count("*").alias("family_titles"), F.sum("filings").alias("family_filings")
    )
    with_totals = Lookup(family_totals).join(assignments, ["family"])
    return with_totals.select(*assignments.columns, "family_titles", "family_filings")


def _find_canonical_titles(titles: DataFrame, min_filings: int) -> DataFrame:
    """Return standalone titles filed at least ``min_filings`` times, with or without a rank prefix."""
    part = F.get("parts", 0).alias("part")
    standalone_titles = titles.filter(F.size("parts") == 1).select(part, "filings")
    standalone_titles = standalone_titles.withColumn("bare", strip_rank_prefix("part"))
    base_title = F.col("part").alias("job")
    unprefixed_titles = standalone_titles.filter(F.col("part") == F.col("bare")).select(
        "bare", base_title
    )
    return (
        Lookup(unprefixed_titles.distinct())
        .join(standalone_titles, ["bare"], "left")
        .groupBy(F.coalesce("job", "part").alias("phrase"))
        .agg(F.sum("filings").alias("support"))
        .filter(F.col("support") >= min_filings)
    )


def _extract_candidate_phrases(
    titles: DataFrame, canonical_titles: DataFrame
) -> DataFrame:
    """Return every title part, plus each n-gram within it that could match a canonical title.

    At each word, n-grams are limited to the lengths of canonical titles starting with that word.
    """
    canonical_tokens = F.split("phrase", " ")
    ngram_lengths = canonical_titles.groupBy(canonical_tokens[0].alias("word")).agg(
        F.collect_set(F.size(canonical_tokens)).alias("lengths")
    )
    all_parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(
        F.array(_TITLE_COLUMN)
    )
    parts = titles.select(
        _TITLE_COLUMN, "filings", F.posexplode(all_parts).alias("part_no", "part")
    )
    parts = parts.withColumns(
        {"words": F.split("part", " "), "bare": strip_rank_prefix("part")}
    )
    start = F.col("start")
    word_count = F.col("word_count")
    ngrams = (
        Lookup(ngram_lengths)
        .join(parts.select("*", F.posexplode("words").alias("start", "word")), ["word"])
        .withColumn("word_count", F.explode("lengths"))
        .filter(start + word_count <= F.size("words"))
        .withColumn(
            "phrase", F.array_join(F.slice("words", start + 1, word_count), " ")
        )
        .withColumn("is_fallback", F.lit(False))
    )
    fallback_columns = {
        "phrase": F.col("part"),
        "word_count": F.size("words"),
        "is_fallback": F.lit(True),
    }
    is_part = F.col("phrase").isin(F.col("part"), F.col("bare")).alias("is_part")
    columns = [_TITLE_COLUMN, "filings", "part_no", *fallback_columns, is_part]
    return ngrams.select(columns).union(
        parts.withColumns(fallback_columns).select(columns)
    )
