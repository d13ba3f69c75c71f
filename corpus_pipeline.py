"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages but
the last preserve the document schema. Each result is materialized as Parquet, so losing an executor
only requires rerunning its in-flight tasks. The command checkpoints every stage under OUTPUT and,
when restarted, resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import packing, queries, simhash, suffix_dedup
from tickloom.llm.pii.model import starter_model
from tickloom.llm.pii.redaction import redact
from tickloom.llm.stages import StageResult, run_stages
from tickloom.llm.vocabulary import resolve_tokenizer_path
from tickloom.session import build_session
from tickloom.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return queries.build_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 words or more."""
    return suffix_dedup.deduplicate_substrings(docs, min_words=50)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, such as [EMAIL]."""
    return redact(docs, starter_model(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.explode_pieces(
        packing.pack_documents(docs, tokenizer_path, queries.PACKING_RULES)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> list[StageResult]:
    """Like `run`, but checkpoint each stage under `output_dir` and skip completed stages."""
    return run_stages(
        STAGES, queries.read_table(spark, sf_dir, "documents"), sf_dir, output_dir
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the results of this data's stages")
    arguments = parser.parse_args()
    for result in run_with_checkpoints(
        build_session(), arguments.data, arguments.output
    ):
        print(json.dumps(result._asdict()))
