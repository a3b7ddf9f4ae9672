"""Build a training corpus from raw documents in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles nulls, duplicate rows and extra columns.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.llm.decontamination import drop_contaminated
from dinwatch.llm.language_id import fit_language_model, filter_by_language_score
from dinwatch.llm.line_chunks import remove_repeated_chunks
from dinwatch.llm.mixing import mix_sources
from dinwatch.llm.near_duplicates import drop_near_duplicates
from dinwatch.llm.queries import TRAINING_MIX
from dinwatch.plans.lineage import scratch_folder
from dinwatch.session import build_session
from dinwatch.sources.folders import get_file_system
from dinwatch.sources.tables import read_repartitioned, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels, and drop texts with no letters or likely language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents that become empty."""
    deduped_df = remove_repeated_chunks(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_changed = F.col("chunks_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_changed | (F.col("text") != ""))
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample sources to their weights. ``copy`` numbers each document's copies."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is checkpointed to a new Parquet directory in shared scratch storage, so losing an
    executor only recomputes part of one stage. Each checkpoint is deleted once the next is written.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = scratch_folder(spark, name)
        stage_df.write.parquet(stage_dir)
        if previous_dir:
            fs, previous_path = get_file_system(spark, previous_dir)
            fs.delete(previous_path, True)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Build the corpus from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the corpus")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
