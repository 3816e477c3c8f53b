"""Exact similarity self-join on trigram sets, without comparing all pairs of texts.

Uses prefix filtering with two-token signatures (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008; Wang et al., "Can We Beat the Prefix Filtering?", 2012). With
trigrams sorted by ascending frequency, two similar texts must share two prefix tokens. Frequent
trigrams, such as those of 'CORPORATION', sort last and do not generate candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName
from visadocket.operators.joins import Lookup, salted_join
from visadocket.workspace import materialize

# Texts with more trigrams than this yield too many token pairs and use single-token signatures.
_LONG_TEXT_THRESHOLD = 80
_PROBES_PER_SLICE = 2_000


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``a < b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``texts`` must have distinct values in its ``text`` column.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1: {threshold}")
    # Use a Fraction so that floating-point error cannot drop pairs exactly at the threshold.
    min_jaccard = Fraction(threshold).limit_denominator()
    overlap = F.size(F.array_intersect(trigrams("a"), trigrams("b")))
    return (
        _generate_candidate_pairs(materialize(texts, "texts"), min_jaccard)
        .withColumn("shared", overlap)
        .filter(
            F.col("shared")
            >= _ceil_fraction(F.col("sizes"), min_jaccard / (1 + min_jaccard))
        )
        .withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
        .select("a", "b", "similarity")
    )


def _generate_candidate_pairs(texts: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` with the sum of their trigram counts as ``sizes``."""
    size = F.col("size")
    other_size = F.col("other_size")
    # Minimum trigram overlap required as the larger (probe) and the smaller (index) text of a pair.
    min_probe_overlap = _ceil_fraction(size, min_jaccard)
    min_index_overlap = _ceil_fraction(size, 2 * min_jaccard / (1 + min_jaccard))

    prefixes = _rarest_trigrams(texts, min_probe_overlap)
    probes = _compute_signatures(
        prefixes, min_probe_overlap, min_probe_overlap <= _LONG_TEXT_THRESHOLD
    )
    index = _compute_signatures(
        prefixes, min_index_overlap, size <= _LONG_TEXT_THRESHOLD
    ).toDF("other", "other_size", "other_reach", "signature")
    is_larger = (size > other_size) | (
        (size == other_size) & (F.col("text") > F.col("other"))
    )
    min_overlap = _ceil_fraction(size + other_size, min_jaccard / (1 + min_jaccard))
    return (
        salted_join(
            probes, index, ["signature"], "inner", _PROBES_PER_SLICE, spread_by="text"
        )
        .filter(is_larger & (F.least("reach", "other_reach") >= min_overlap))
        .select(
            F.least("text", "other").alias("a"),
            F.greatest("text", "other").alias("b"),
            (size + other_size).alias("sizes"),
        )
        .distinct()
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded up."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _prefix(tokens: ColumnOrName, min_overlap: Column) -> Column:
    """Return the shortest prefix containing two of any ``min_overlap`` trigrams of the text."""
    return F.slice(tokens, 1, (F.col("size") - min_overlap + 2).cast("int"))


def _rarest_trigrams(texts: DataFrame, min_overlap: Column) -> DataFrame:
    """Return each text with its trigram count (``size``) and its ``prefix`` of rarest trigrams.

    An empty sentinel token is appended to each list, so a single shared trigram also forms a pair.
    """
    tokens = texts.withColumn("token", F.explode(trigrams("text")))
    counted = Lookup(tokens.groupBy("token").count()).join(tokens, ["token"])
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).getField(
        "token"
    )
    ordered = counted.groupBy("text").agg(
        F.count("*").alias("size"), rarest_first.alias("tokens")
    )
    prefix = _prefix(F.array_append("tokens", ""), min_overlap)
    return materialize(
        ordered.select("text", "size", prefix.alias("prefix")), "prefixes"
    )


def _compute_signatures(
    prefixes: DataFrame, min_overlap: Column, use_pairs: Column
) -> DataFrame:
    """Generate the signatures of each text.

    ``reach`` is the upper bound on the overlap when that signature is the first to match.
    """
    tokens = prefixes.select(
        "*", F.posexplode(_prefix("prefix", min_overlap)).alias("at", "token")
    )
    remaining = F.col("size") - F.col("at")
    pair_signatures = (
        tokens.filter(use_pairs)
        .withColumn("earlier", F.explode(F.slice("prefix", 1, "at")))
        .select("text", "size", remaining + 1, F.xxhash64("earlier", "token"))
    )
    single_signatures = tokens.filter(F.col("size") > _LONG_TEXT_THRESHOLD).select(
        "text", "size", remaining, F.xxhash64("token")
    )
    return pair_signatures.union(single_signatures).toDF(
        "text", "size", "reach", "signature"
    )
