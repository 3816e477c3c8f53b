"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are grouped by length, then by a hash of their prefix. Only texts that still share a group
after both steps are hashed in full, and only the full hash determines equality. Every step is a
partially aggregated count, so a text with a billion copies costs one row per task.

Null text is treated as an empty string. No other normalization is applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.text import null_to_empty
from visadocket.operators.joins import Lookup
from visadocket.workspace import materialize

PREFIX_CHARS = 64
FILTER_WORDS = 2**20


def find_exact_duplicates(
    docs: DataFrame,
    extra_cols: Sequence[str | Column] = (),
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` per row, without shuffling text.

    Among identical texts, the largest ``doc_id`` is kept; null IDs sort lowest. Every copy of a
    duplicate row counts toward ``group_size`` and gets the same result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are ignored.
        extra_cols: Additional columns or expressions to return with each row.
        prefix_chars: Prefix length for the second grouping step. Does not affect results.
        filter_words: Bitmap filter size; see :func:`_with_digests`. Does not affect results.
    """
    row = F.struct(F.col("doc_id"), *extra_cols)
    hashed_df = materialize(
        _with_digests(docs, row, prefix_chars, filter_words), "digests"
    )
    candidates_df = hashed_df.filter(F.col("digest").isNotNull())
    duplicate_groups_df = (
        candidates_df.groupBy("digest")
        .agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    doc_id = F.col("row.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return (
        Lookup(duplicate_groups_df)
        .join(candidates_df, ["digest"], "left")
        .unionByName(
            hashed_df.filter(F.col("digest").isNull()), allowMissingColumns=True
        )
        .select(
            doc_id,
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            doc_id.eqNullSafe(keep_id).alias("kept"),
            *(
                F.col("row")[name].alias(name)
                for name in hashed_df.schema["row"].dataType.names[1:]
            ),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``.

    Fully identical rows are also deduplicated. All columns pass through unchanged, and only
    candidate duplicate groups are shuffled, one row per group per task.
    """
    hashed_df = _with_digests(docs, F.struct("*"), prefix_chars, filter_words)
    dedup_window = Window.partitionBy("digest").orderBy(
        F.desc("row.doc_id"), F.xxhash64(F.col("row").cast("string"))
    )
    deduped_df = (
        hashed_df.filter(F.col("digest").isNotNull())
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
    )
    return (
        hashed_df.filter(F.col("digest").isNull())
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _with_digests(
    docs: DataFrame, row: Column, prefix_chars: int, filter_words: int
) -> DataFrame:
    """Return ``row`` and ``digest``: the text's SHA-256, or null if it is known to be unique.

    Candidate groups are broadcast as a bitmap of at most ``filter_words`` 64-bit words, which
    bounds the broadcast regardless of corpus size. A bit collision only costs an extra hash.
    """
    text = null_to_empty("text")
    length = F.octet_length(text)
    group_key = F.xxhash64(length, F.substring(text, 1, prefix_chars)).alias("group")
    prefixes_df = materialize(
        docs.select(length.alias("length"), group_key), "prefixes"
    )
    same_length_df = Lookup(_find_duplicate_keys(prefixes_df, "length")).join(
        prefixes_df, ["length"]
    )
    same_prefix_df = _find_duplicate_keys(same_length_df, "group")

    word_index = F.pmod(F.shiftright("group", 6), filter_words).alias("word")
    bit_index = F.pmod("group", 64).cast("int")
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("bits")
    bitmap_df = materialize(
        same_prefix_df.groupBy(word_index).agg(bits), "surviving-groups"
    )
    digest = F.when(F.getbit("bits", bit_index) == 1, F.unhex(F.sha2("text", 256)))
    return (
        docs.select(row.alias("row"), text.alias("text"), group_key)
        .select("*", word_index)
        .join(F.broadcast(bitmap_df), "word", "left")
        .select("row", digest.alias("digest"))
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)
