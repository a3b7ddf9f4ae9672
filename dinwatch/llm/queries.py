"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``conversations``
(conv_id, turn, role, text). Each report has one row per document, vector or conversation. Digests
replace texts and spans so that two runs can be compared without handling their content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.llm.chat import expand_replies, parse_turns, trainable_text
from dinwatch.llm.columns import make_struct
from dinwatch.llm.decontamination import find_leaks
from dinwatch.llm.embedding_duplicates import embedding_duplicates
from dinwatch.llm.language_id import fit_language_model, identify_languages
from dinwatch.llm.line_chunks import remove_repeated_chunks
from dinwatch.llm.mixing import MixConfig, cyclic_weights, plan_mix, word_count
from dinwatch.llm.near_duplicates import find_duplicate_classes
from dinwatch.llm.nn_descent import NNDescentConfig
from dinwatch.llm.personal_candidates import KINDS
from dinwatch.llm.personal_data import find_personal_data, fit_span_model
from dinwatch.llm.personal_examples import generate_synthetic_examples
from dinwatch.llm.secret_scan import scan_secrets
from dinwatch.llm.spans import format_spans
from dinwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from dinwatch.plans.lineage import checkpoint
from dinwatch.sources.tables import read_repartitioned, read_table

TRAINING_MIX = MixConfig(cyclic_weights((3, 1, 2)), volume=1.5, max_repeats=2)
EMBEDDING_DEDUP_CONFIG = NNDescentConfig(threshold=0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = _read_documents(spark, data_dir)
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_mix(doc_sizes, TRAINING_MIX, F.col("size"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each document as a repository and its source as the owner."""
    scanned = scan_secrets(
        _read_documents(spark, data_dir), repository="doc_id", owner="source"
    )
    secrets = F.col("secrets")
    verdict_counts = [
        _count_matching(secrets, "verdict", name)
        for name in ("live", "example", "placeholder")
    ]
    return scanned.select(
        "doc_id", *_span_digests(secrets, ("assign", "access", "hex")), *verdict_counts
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return make_struct(kind=kind_rank, start=span["start"], span=span)

    findings = find_personal_data(
        _read_documents(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    sorted_spans = F.sort_array(F.transform("spans", with_sort_key))["span"]
    digests = _span_digests(F.col("ordered"), ("email", "ip", "card", "phone"))
    return findings.select("doc_id", sorted_spans.alias("ordered")).select(
        "doc_id", *digests
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document text by removing line chunks that occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "chunks_removed", "chars_removed")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a cluster of near-duplicate vectors."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_duplicate_classes(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    sentences = F.transform(
        "offending", lambda span: span.withField("kind", F.lit("toxic"))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        format_spans(sentences).alias("sentences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document contains benchmark items, and where."""
    scanned = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.to_json("leaks").alias("leaks"),
        (F.size("short_quotes") > 0).alias("quotes_short_item"),
        F.to_json("short_quotes").alias("short_quotes"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, parse them back and compute digests per conversation."""

    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    examples = expand_replies(turns, keep_unanswered=True)
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    )
    per_example = parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialise_turn), ""), 256).alias(
            "turns_sha256"
        ),
        make_struct(place=F.col("loss_start"), text=trainable_text()).alias("trained"),
        F.length("text").alias("chars"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("trained"))["text"], "")
    return per_example.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` equal folds. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _count_matching(items: Column, field: str, value: str) -> Column:
    matching = F.filter(items, lambda item: item[field] == value)
    return F.size(matching).cast("long").alias(f"n_{value}")


def _span_digests(spans: Column, certain_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the rule-confirmed spans, plus a list of all spans."""
    certain_spans = F.filter(spans, lambda span: span["certain"])
    return [
        *[_count_matching(certain_spans, "kind", kind) for kind in certain_kinds],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
