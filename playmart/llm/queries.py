"""Queries that run each corpus operator with production settings on tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import find_contamination
from playmart.llm.embedding_dedup import deduplicate_embeddings
from playmart.llm.jaccard_join import jaccard_join
from playmart.llm.language import identify_language, train_language_model
from playmart.llm.license_templates import BASE_TEMPLATES, STANDARD_TEMPLATES
from playmart.llm.licenses import scan_licenses
from playmart.llm.main_text import extract_main_text
from playmart.llm.mixing import assign_round_robin_weights, plan_mixture
from playmart.llm.token_store import read_tokens, write_tokens
from playmart.llm.warc import read_warc, resolve_revisits, write_warc
from playmart.scratch import scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer_file() -> str:
    """Return the URI of the byte-level tokenizer in the local ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').absolute()}"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_to_sorted_csv(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report the positions of base template matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, BASE_TEMPLATES + STANDARD_TEMPLATES)
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _to_sorted_csv(F.col("base.label")).alias("base_labels"),
        _to_sorted_csv(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count (5-word shingles, Jaccard 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).drop("key")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and link count at cosine threshold 0.9."""
    return deduplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with round-robin source weights 1, 2 and 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(documents, assign_round_robin_weights(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back."""
    folder = scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_warc(spark, folder))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read the decoded documents back."""
    folder = scratch_folder(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        default_tokenizer_file(),
    )
    return read_tokens(spark, folder, with_ids=False)


def _to_sorted_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
