"""Prepare a text corpus step by step. Tables are Parquet, and no step replaces earlier output."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from visadocket.llm import chat, embedding_dedup, packing, quality, token_counts, warc
from visadocket.llm.exact_dedup import drop_exact_duplicates
from visadocket.llm.jaccard_join import JaccardJoin
from visadocket.llm.queries import is_held_out, quality_model
from visadocket.llm.sentence_pieces import encode_pieces
from visadocket.llm.token_store import write_token_store
from visadocket.session import build_session
from visadocket.sources.filesystem import FileSystem

# A command returns the table to save, or nothing if it writes files of its own.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. It stops before any work if its output exists."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if FileSystem(spark, args.output).exists(args.output):
        raise SystemExit(f"{args.output} exists already")
    if (table := args.command(spark, args)) is not None:
        table.write.parquet(args.output)


def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages (page_id, url, html) as WARC files, with revisits for repeated payloads."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


def read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a folder of WARC files into a table of whole payloads, with any damage named."""
    return warc.read_archives(spark, args.input)


def train_quality(spark: SparkSession, args: Namespace) -> None:
    """Train and save a quality model, and show how it treats the third of the labels left out."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    model = quality_model(docs, labels)
    quality.save_model(spark, model, args.output)
    quality.acceptance_by_label(docs, labels.filter(is_held_out()), model).orderBy(
        "label"
    ).show()


def filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that a saved quality model accepts."""
    model = quality.load_model(spark, args.model)
    return quality.keep_good_documents(
        spark.read.parquet(args.input), model, args.accept_from
    )


def drop_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return drop_exact_duplicates(spark.read.parquet(args.input))


def drop_near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Of documents linked by their five-word Jaccard similarity, keep the smallest doc_id."""
    return JaccardJoin(args.threshold).drop_near_duplicates(
        spark.read.parquet(args.input)
    )


def link_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group vectors (vec_id, embedding) by cosine, and mark one of each group as kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        spark.read.parquet(args.input), args.threshold
    )


def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the bytes and tokens of each document under a byte-level BPE."""
    return token_counts.count_tokens(spark.read.parquet(args.input), args.tokenizer)


def align_pieces(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode documents with SentencePiece, with the bytes of the text that each piece covers."""
    return encode_pieces(spark.read.parquet(args.input), args.tokenizer)


def store_tokens(spark: SparkSession, args: Namespace) -> None:
    """Save the documents' token ids in a compressed store, where each can be read alone."""
    write_token_store(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
    )


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    docs = spark.read.parquet(args.input)
    pieces = packing.tokenize_into_pieces(
        docs, args.tokenizer, args.end_id, args.capacity
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, args.capacity))


def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold a chat event log into conversations, rendered with a loss mask over the answers."""
    return chat.render_conversations(
        chat.aggregate_message_events(spark.read.parquet(args.input))
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="python -m visadocket.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        options.add_argument("input", help="the table or folder to read")
        options.add_argument("output", help="a path that does not exist yet")
        return options

    add(write_warc)
    add(read_warc)
    add(train_quality).add_argument(
        "--labels", required=True, help="table of doc_id and quality"
    )
    filtering = add(filter_quality)
    filtering.add_argument("--model", required=True, help="the output of train-quality")
    _add_numeric_option(
        filtering, "--accept-from", quality.ACCEPT_THRESHOLD, "least score to keep"
    )
    add(drop_copies)
    _add_numeric_option(
        add(drop_near_copies), "--threshold", JaccardJoin.threshold, "least similarity"
    )
    _add_numeric_option(
        add(link_vectors), "--threshold", embedding_dedup.THRESHOLD, "least cosine"
    )
    _add_tokenizer_option(add(count_tokens))
    _add_tokenizer_option(add(align_pieces))
    _add_end_id_option(_add_tokenizer_option(add(store_tokens)))
    packer = _add_end_id_option(_add_tokenizer_option(add(pack)))
    _add_numeric_option(
        packer, "--capacity", packing.SEQUENCE_CAPACITY, "most tokens in a sequence"
    )
    add(format_chats)
    return parser


def _add_numeric_option(
    options: ArgumentParser, flag: str, default: float, meaning: str
) -> None:
    options.add_argument(
        flag, type=type(default), default=default, help=f"{meaning} ({default})"
    )


def _add_tokenizer_option(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--tokenizer", required=True, help="vocabulary file on this machine"
    )
    return options


def _add_end_id_option(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    return options
