"""Command-line interface for the corpus operators: ``python -m playmart.llm COMMAND ...``.

Inputs and outputs are Parquet, so commands can be chained.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.cli import add_command, run_command
from playmart.llm import chat, language, licenses, token_store, warc
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.embedding_dedup import deduplicate_embeddings
from playmart.llm.jaccard_join import drop_near_duplicates
from playmart.llm.main_text import extract_main_text
from playmart.llm.mixing import mix_sources


def extract(spark: SparkSession, pages: str) -> DataFrame:
    """Extract documents from pages (page_id, url, html), using the URL host as the source."""
    return extract_main_text(spark.read.parquet(pages)).select(
        F.col("page_id").alias("doc_id"),
        "text",
        F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("source"),
        "n_chars",
        "url",
    )


def format_chats(
    spark: SparkSession, turns: str, trained_role: str = "assistant"
) -> DataFrame:
    """Format chat turns (conv_id, turn, role, text) as training text with loss spans."""
    return chat.format_conversations(spark.read.parquet(turns), trained_role)


def identify_language(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Train on labelled data (doc_id, text, lang), then add lang_pred and score to documents."""
    model = language.train_language_model(spark.read.parquet(labelled))
    return language.identify_language(spark.read.parquet(documents), model)


def scan_licenses(spark: SparkSession, documents: str) -> DataFrame:
    """Annotate each document with its license notices and their positions."""
    return licenses.scan_licenses(spark.read.parquet(documents))


def dedup_texts(
    spark: SparkSession, documents: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop exact and near duplicates, keeping one document per group."""
    return drop_near_duplicates(spark.read.parquet(documents), threshold, shingle_words)


def dedup_vectors(
    spark: SparkSession, embeddings: str, threshold: float = 0.9
) -> DataFrame:
    """Group vectors (vec_id, embedding) by cosine similarity and flag one to keep per group."""
    return deduplicate_embeddings(spark.read.parquet(embeddings), threshold)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark (item_id, text)."""
    return drop_contaminated(
        *map(spark.read.parquet, (documents, benchmark)), window_words
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents to match a table of mixture weights (source, weight)."""
    options = {"budget_share": budget_share, "max_repeats": max_repeats, "seed": seed}
    return mix_sources(
        spark.read.parquet(documents), spark.read.parquet(weights), **options
    )


def write_warc(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write pages to a WARC archive in a new folder and list the files written."""
    return warc.write_warc(spark.read.parquet(pages), folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the records in a WARC archive."""
    return warc.read_warc(spark, folder)


def write_tokens(
    spark: SparkSession,
    documents: str,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, write the token ids to a new folder and list the blocks written."""
    return token_store.write_tokens(
        spark.read.parquet(documents), folder, tokenizer_file, end_id
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and validate the documents in a token store."""
    return token_store.read_tokens(spark, folder)


COMMANDS = (
    extract,
    format_chats,
    identify_language,
    scan_licenses,
    dedup_texts,
    dedup_vectors,
    decontaminate,
    mix,
    write_warc,
    read_warc,
    write_tokens,
    read_tokens,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="playmart.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        add_command(
            subparsers,
            command.__name__.replace("_", "-"),
            command,
            inspect.getdoc(command),
        )
    return run_command(parser, argv)
