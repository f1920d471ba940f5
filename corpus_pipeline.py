"""Pipeline that converts raw documents into token ids for training.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_FOLDER

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage processes the full
output of the previous one and is materialized as Parquet before the next starts. All stages accept
empty tables, nulls, duplicate rows and texts of any length; all but the last preserve every column.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.jaccard_join import drop_near_duplicates
from playmart.llm.language import filter_by_language_score, train_language_model
from playmart.llm.mixing import assign_round_robin_weights, mix_sources
from playmart.llm.queries import default_tokenizer_file, read_corpus_table
from playmart.llm.token_store import read_tokens, write_tokens
from playmart.scratch import materialize, scratch_folder
from playmart.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the language labels; drop null, letterless and low-confidence texts."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Null and empty texts are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to weight sources 1, 2 and 3. Drop texts with no words."""
    return mix_sources(docs, assign_round_robin_weights(docs))


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates, and read back the document metadata."""
    folder = folder or scratch_folder(spark, "tokens")
    write_tokens(docs, folder, default_tokenizer_file())
    return read_tokens(spark, folder, with_ids=False)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return one row per stored document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (output_name, output_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(output_stage(spark, docs, sf_dir, token_folder), output_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token store")
    args = parser.parse_args()
    stored_docs = run(
        build_session("corpus-pipeline"), args.data_dir, args.token_folder
    )
    stored_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
