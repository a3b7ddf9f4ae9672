"""Score sentence toxicity from document-level labels using multiple-instance learning.

A sentence's toxicity probability is a logistic function of its words and their prefixes and
suffixes. A document is toxic if any sentence is toxic (noisy-OR), so document labels are enough to
train the sentence model, and a single toxic sentence is not diluted in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.draws import RandomSampler
from dinwatch.llm.columns import text_or_empty
from dinwatch.llm.joins import measured
from dinwatch.llm.noisy_or import Instances, NoisyOr, fit_noisy_or
from dinwatch.llm.sampling import class_sizes, stratified_sample
from dinwatch.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    make_text_udf,
    mix64,
    split_words,
    batch_texts,
)
from dinwatch.plans.lineage import checkpoint, staged

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
# Minimum G statistic for a feature. Fewer than one term in a thousand reaches it by chance.
_MIN_EVIDENCE = 10.0
# In a large sample even common words pass the G-test, so a feature must also be this many times as
# frequent in toxic texts as in non-toxic ones.
_MIN_LIFT = 2.0
_FEATURES_SCHEMA = "n_sentences long, hits array<struct<sentence: long, cue: long>>"
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training data, independent of corpus size.

    About ``documents_per_class`` documents per class are sampled by hash. The words and affixes
    most strongly associated with the label become features (cues), up to ``max_cues``. Only feature
    occurrences are collected to the driver, and documents are downsampled further to keep these
    within about ``max_cue_hits``.
    """

    documents_per_class: int = 8000
    max_cues: int = 20_000
    max_cue_hits: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model over sentences, with the term hashes in ``cues`` as its features."""

    cues: pd.Index
    noisy_or: NoisyOr

    def judge(self, texts: list[str]) -> pa.Array:
        """Return each text's toxicity ``score`` and the ``sentences`` that score at least 0.5."""
        words = split_words(texts)
        sentence_bounds = _sentence_bounds(words)
        instances = _build_instances(words, sentence_bounds, self.cues)
        log_odds = self.noisy_or.log_odds(instances)
        toxic_idx = np.flatnonzero(log_odds >= 0)
        text_idx = instances.bag_of[toxic_idx]
        span_fields = {
            "start": words.starts[sentence_bounds[toxic_idx]] - words.origins[text_idx],
            "end": words.ends[sentence_bounds[toxic_idx + 1] - 1]
            - words.origins[text_idx],
            "score": 1 / (1 + np.exp(-log_odds[toxic_idx])),
        }
        scores = pa.array(self.noisy_or.bag_chances(instances, log_odds, len(texts)))
        spans_by_text = _build_struct_lists(span_fields, text_idx, len(texts))
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], ["score", "sentences"]
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Null labels and IDs are ignored, and conflicting labels resolve to toxic. Sample weights
    preserve the original class proportions. If there are no toxic examples, every score is 0.
    """
    valid = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    doc_labels = valid.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sizes = class_sizes(doc_labels, "toxic", max_classes=2)
    sampled_labels = stratified_sample(
        doc_labels, "toxic", sizes, config.documents_per_class, ("doc_id",)
    )
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        measured(sampled_labels), "doc_id"
    )
    with staged(sample.distinct()) as train_df:
        train_sizes = class_sizes(train_df, "toxic", max_classes=2)
        if True not in train_sizes:
            return ToxicityModel(
                pd.Index([], np.int64), NoisyOr(np.zeros(0), -np.inf, -np.inf)
            )
        cues = _select_top_cues(
            train_df, train_sizes[True] / sum(train_sizes.values()), config.max_cues
        )
        instances, is_toxic = _collect_instances(train_df, cues, config.max_cue_hits)
    sample_weights = np.array(
        [max(sizes[label], config.documents_per_class) for label in is_toxic]
    )
    return ToxicityModel(
        cues, fit_noisy_or(instances, is_toxic, sample_weights, len(cues))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity probability as ``score`` and its toxic sentences as ``offending``.

    ``offending`` lists the sentences whose own ``score`` is at least 0.5, with ``start`` and
    ``end`` offsets in code points. Each row is scored on its text alone. Texts without words,
    including null and empty texts, get the minimum score: the baseline rate of toxic labels not
    explained by any word.
    """
    prediction = make_text_udf(model.judge, _PREDICTION_SCHEMA)(text_or_empty())
    return docs.withColumns(
        {"score": prediction["score"], "offending": prediction["sentences"]}
    )


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    terminators = np.flatnonzero(np.isin(words.codes, _SENTENCE_ENDS, kind="sort"))
    is_boundary = np.zeros(len(words.ids) + 1, bool)
    is_boundary[np.searchsorted(words.starts, terminators)] = is_boundary[0] = True
    return np.flatnonzero(is_boundary)


def _hash_terms(vocabulary: list[str]) -> np.ndarray:
    """Hash each word and its prefixes and suffixes, using 0 for affixes longer than the word."""
    terms = [hash_strings(vocabulary)]
    for seed, strings in enumerate(
        (vocabulary, [word[::-1] for word in vocabulary]), 1
    ):
        code_points = np.array(strings, f"U{_LONGEST_STEM}").view(np.uint32)
        affix_hash = mix64(np.full(len(vocabulary), seed, np.uint64))
        for length, code_point in enumerate(
            code_points.reshape(-1, _LONGEST_STEM).T, 1
        ):
            affix_hash = mix64(affix_hash + code_point)
            if length >= _SHORTEST_STEM:
                terms.append(affix_hash * (code_point != 0))
    return np.column_stack(terms).view(np.int64)


def _build_instances(
    words: TokenizedTexts, sentence_bounds: np.ndarray, cues: pd.Index
) -> Instances:
    """Build one instance per sentence and one bag per text. A word counts once per sentence."""
    terms = _hash_terms(words.vocabulary)
    word_to_cues = cues.get_indexer(terms.ravel()).reshape(terms.shape)
    hit_idx = np.flatnonzero((word_to_cues >= 0).any(axis=1)[words.ids])
    sent_idx = np.searchsorted(sentence_bounds, hit_idx, "right") - 1
    sent_idx, word_ids = np.divmod(
        np.unique(sent_idx * len(terms) + words.ids[hit_idx]), len(terms)
    )
    cue_idx = word_to_cues[word_ids]
    hits = (sent_idx[:, None] * len(cues) + cue_idx)[cue_idx >= 0]
    text_idx = np.searchsorted(words.bounds, sentence_bounds[:-1], "right") - 1
    return Instances(
        text_idx, np.ones(len(text_idx)), *np.divmod(hits, max(len(cues), 1))
    )


def _build_struct_lists(
    fields: dict[str, np.ndarray], parent_idx: np.ndarray, n_lists: int
) -> pa.Array:
    """Build an Arrow array of struct lists. Field values must be sorted by parent list index."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_idx, minlength=n_lists)), structs
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, overall and among toxic texts."""
    for batch in batches:
        labels = iter(batch["toxic"].to_pylist())
        for texts in batch_texts(batch["text"]):
            n_texts = np.int64(len(texts))
            words = split_words(texts)
            is_toxic = np.fromiter(labels, bool, n_texts)
            terms = _hash_terms(words.vocabulary)
            term_codes, unique_terms = pd.factorize(terms.ravel())
            word_ids, text_idx = np.divmod(
                pd.unique(words.ids * n_texts + words.owners), n_texts
            )
            pairs = (
                term_codes.reshape(terms.shape)[word_ids] * n_texts + text_idx[:, None]
            )
            term_idx, text_idx = np.divmod(
                pd.unique(pairs[(terms != 0)[word_ids]]), n_texts
            )
            doc_freq = np.bincount(term_idx, minlength=len(unique_terms))
            toxic_freq = np.bincount(
                term_idx[is_toxic[text_idx]], minlength=len(unique_terms)
            )
            yield pa.record_batch(
                {"term": unique_terms, "texts": doc_freq, "toxic": toxic_freq}
            )


def _select_top_cues(sample: DataFrame, toxic_rate: float, max_cues: int) -> pd.Index:
    """Select the terms most strongly associated with the toxic label, ranked by G statistic."""
    counts = (
        sample.mapInArrow(_count_terms, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    n_texts, n_toxic = F.col("texts"), F.col("toxic")

    def g_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(F.try_divide(count, n_texts * rate))
        ).otherwise(0.0)

    g_statistic = 2 * (
        g_term(n_toxic, toxic_rate) + g_term(n_texts - n_toxic, 1 - toxic_rate)
    )
    has_min_lift = (
        n_toxic * (1 - toxic_rate) >= (n_texts - n_toxic) * toxic_rate * _MIN_LIFT
    )
    significant_terms = counts.where(has_min_lift & (g_statistic >= _MIN_EVIDENCE))
    top_terms = (
        significant_terms.orderBy(g_statistic.desc(), "term").limit(max_cues).collect()
    )
    return pd.Index([row.term for row in top_terms], np.int64)


def _collect_instances(
    sample: DataFrame, cues: pd.Index, max_cue_hits: int
) -> tuple[Instances, np.ndarray]:
    """Collect the sample's sentence instances and document labels to the driver.

    Within each text, sentences without a cue are merged into one weighted instance.
    """

    def extract_features(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        batch = _build_instances(words, _sentence_bounds(words), cues)
        hits = {"sentence": batch.hit_instance, "cue": batch.hit_feature}
        n_sentences = pa.array(np.bincount(batch.bag_of, minlength=len(texts)))
        hits_by_text = _build_struct_lists(
            hits, batch.bag_of[batch.hit_instance], len(texts)
        )
        return pa.StructArray.from_arrays(
            [n_sentences, hits_by_text], ["n_sentences", "hits"]
        )

    features = make_text_udf(extract_features, _FEATURES_SCHEMA)(F.col("text")).alias(
        "described"
    )
    random_value = (
        RandomSampler(0, ("doc_id", "text")).uniform("collected").alias("draw")
    )
    features_df = checkpoint(sample.select("toxic", random_value, features))
    features_df = features_df.select("toxic", "draw", "described.*")
    n_hits = features_df.agg(F.sum(F.size("hits") + 1)).first()[0]
    rows = (
        features_df.where(F.col("draw") * n_hits < max_cue_hits)
        .toArrow()
        .sort_by("draw")
    )

    hits = rows["hits"].combine_chunks()
    text_idx = hits.value_parent_indices().to_numpy()
    sent_idx, cue_idx = (field.to_numpy() for field in hits.flatten().flatten())
    is_first_hit = (np.diff(text_idx, prepend=-1) != 0) | (
        np.diff(sent_idx, prepend=-1) != 0
    )
    n_without_cues = rows["n_sentences"].to_numpy() - np.bincount(
        text_idx[is_first_hit], minlength=len(rows)
    )
    instances = Instances(
        bag_of=np.append(text_idx[is_first_hit], np.arange(len(rows))),
        repeats=np.append(np.ones(is_first_hit.sum()), n_without_cues),
        hit_instance=is_first_hit.cumsum() - 1,
        hit_feature=cue_idx,
    )
    return instances, rows["toxic"].to_numpy()
