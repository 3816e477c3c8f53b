"""Named corpus queries, each applying one operator to a full table and returning per-row results.

Texts and id arrays are reported as digests, so results are cheap to compare across runs or
clusters. Queries that can be expressed in plain SQL have a DuckDB equivalent in an adjacent
constant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.text import null_to_empty
from visadocket.llm import chat, exact_dedup, packing, quality, token_store, warc
from visadocket.llm.embedding_dedup import find_near_duplicate_vectors
from visadocket.llm.jaccard_join import JaccardJoin
from visadocket.llm.sentence_pieces import encode_pieces
from visadocket.llm.subword_model import SubwordModel
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.token_counts import count_tokens
from visadocket.llm.tokenization import tokenizer_path
from visadocket.operators.joins import Lookup
from visadocket.workspace import create_temp_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return packing_report(read_corpus_table(spark, data_dir, "documents"))


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with EOS id 0, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(BYTE_BPE, tokenizer_dir), end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM linked
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC archives, read them back and summarize each page's payload."""
    archive_dir = output_dir or create_temp_dir(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = warc.read_archives(spark, archive_dir, payload_columns)
    return records.select("page_id", *payload_columns, "record_type", "refers_to")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``documents`` to a token store, read it back and checksum each document's token ids."""
    store_dir = output_dir or create_temp_dir(spark, "token-store")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, store_dir, tokenizer_path(WORD_BPE, tokenizer_dir), end_id=1
    )
    stored_docs = token_store.read_token_store(spark, store_dir)
    return stored_docs.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained for that group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, [F.sha2(null_to_empty("text"), 256).alias("text_sha256")]
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and degree at a 0.95 cosine similarity threshold."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's SentencePiece ids, decoded text and byte coverage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, tokenizer_path(PIECE_BPE, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("byte_offsets", -1) - F.get("byte_offsets", 0)).alias(
            "covered_bytes"
        ),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return byte and token counts per document, flagging those with more than ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(BYTE_BPE, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. ``held_out`` flags the split excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scores = quality.score_quality(docs, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train a quality classifier, holding out a fixed third of the labels for evaluation."""
    return quality.train_quality_model(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    """Return a predicate that is true for the third of ids held out by :func:`quality_model`."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def chat_report(
    events: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Aggregate and render chat events, then summarize the output's turns and loss target text."""
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = (
        chat.render_conversations(chat.aggregate_message_events(events, turns_per_part))
        .withColumn("turns", chat.parse_turns(formatted))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            F.array_join(lines, "").alias("spoken"),
            F.array_join(
                chat.extract_masked_texts(formatted, F.col("loss_mask")), ""
            ).alias("trained"),
        )
    )
    return _concat_conversation_parts(
        parts, events.select("conv_id", chat.get_turn_part(turns_per_part))
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("spoken", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _concat_conversation_parts(parts: DataFrame, part_keys: DataFrame) -> DataFrame:
    """Return one row per conversation for hashing. Only multi-part conversations are shuffled."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    multipart_ids = Lookup(
        part_keys.distinct().groupBy(join_key).count().filter(F.col("count") > 1)
    )
    if multipart_ids.is_empty:
        return parts

    def concat_in_order(col_name: str) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", col_name))
        )
        return F.array_join(sorted_parts[col_name], "").alias(col_name)

    parts_with_counts = multipart_ids.join(parts.select("*", join_key), ["key"], "left")
    totals = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    merged = (
        parts_with_counts.filter(F.isnotnull("count"))
        .groupBy("conv_id")
        .agg(*totals, concat_in_order("spoken"), concat_in_order("trained"))
    )
    return (
        parts_with_counts.filter(F.isnull("count")).select(merged.columns).union(merged)
    )
