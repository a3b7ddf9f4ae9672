"""Language identification with a unigram subword model per language.

The subword pieces come from a public byte-level vocabulary. A text's likelihood is the sum over all
its segmentations, computed with the forward algorithm. Pieces either start with a space or lie
inside a word, so the sum factorises over words and each distinct word is scored once per batch.
Words containing a digit carry no language signal and are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.llm.columns import text_or_empty
from dinwatch.llm.lattice import Lattice, PieceTrie
from dinwatch.llm.sampling import class_sizes, stratified_sample
from dinwatch.llm.words import TokenizedTexts, make_text_udf, split_words, batch_texts
from dinwatch.plans.lineage import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Smooth each language with all the others so that a foreign quotation cannot rule it out.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
_UNKNOWN_ODDS = 1e-6
_DIGIT = re.compile(r"\d")


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a column of piece probabilities for each language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def log_posteriors(self, texts: list[str]) -> np.ndarray:
        """Return the log posterior probability of each language for each text.

        The remaining probability mass goes to an unknown language with uniform piece probabilities.
        """
        words = split_words(texts)
        unknown_probs = np.full(
            len(self.probabilities), 1 / len(self.probabilities), np.float32
        )
        piece_probs = np.column_stack([self.probabilities, unknown_probs])
        word_scores = Lattice(_encode_words(words), self.trie).log_likelihoods(
            piece_probs
        )
        text_indices = words.owners
        text_scores = [
            np.bincount(text_indices, column[words.ids], len(texts))
            for column in word_scores.T.copy()
        ]
        log_joint = np.column_stack(text_scores) + np.append(
            self.log_priors, np.log(_UNKNOWN_ODDS)
        )
        return log_joint[:, :-1] - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    rank_file: str | None = None,
    documents_per_language: int = 2000,
    n_iterations: int = 3,
) -> LanguageModel:
    """Fit a model to the ``text`` and non-null ``lang`` of documents by expectation maximisation.

    Samples about ``documents_per_language`` documents per language by hash; duplicate rows each
    count. Expected piece counts are summed on the executors, so only the model is collected.
    ``rank_file`` is a tiktoken vocabulary, by default the multilingual one in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY
    )
    trie = PieceTrie.read(rank_file)
    doc_counts = class_sizes(labelled_docs, "lang", MAX_LANGUAGES)
    probabilities = np.full(
        (len(trie.lengths), len(doc_counts)), 1 / len(trie.lengths), np.float32
    )
    if doc_counts:
        key_cols = ("doc_id", "text")
        sample = stratified_sample(
            labelled_docs, "lang", doc_counts, documents_per_language, key_cols
        )
        language_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).alias("language")
        word_counts = (
            sample.select(language_index, "text")
            .mapInArrow(_count_words, "language long, word binary, repeats long")
            .groupBy("language", "word")
            .agg(F.sum("repeats").alias("repeats"))
        )
        with staged(word_counts) as staged_counts:
            for _ in range(n_iterations):
                probabilities = _smoothed_probabilities(
                    _expected_counts(staged_counts, trie, probabilities)
                )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(trie, tuple(doc_counts), log_priors, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its posterior probability, ``score``.

    Each prediction depends only on the row's text. Texts without letters, including null and empty
    ones, get ``und`` and 0, as do all texts if the model has no languages. Ties go to the first
    language by name. A text that matches no language gets the closest one, with a score near 0.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: list[str]) -> pa.Array:
        log_posteriors = model.log_posteriors(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        top_languages = np.array(model.languages, object)[log_posteriors.argmax(axis=1)]
        languages = pa.array(
            np.where(has_letter, top_languages, UNDETERMINED), pa.string()
        )
        scores = pa.array(np.exp(log_posteriors.max(axis=1)) * has_letter)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    prediction = make_text_udf(predict, "language string, score double")(
        text_or_empty()
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a non-zero probability of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _encode_words(words: TokenizedTexts) -> list[bytes]:
    """Encode each distinct word as UTF-8 with a leading space; words with a digit become empty."""
    return [
        f" {word}".encode() if word.isalpha() or not _DIGIT.search(word) else b""
        for word in words.vocabulary
    ]


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in pc.unique(batch["language"]):
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for texts in batch_texts(rows["text"]):
                words = split_words(texts)
                word_counts = np.bincount(words.ids)
                encoded = pa.array(_encode_words(words), pa.binary())
                languages = np.full(len(word_counts), language)
                yield pa.record_batch(
                    {"language": languages, "word": encoded, "repeats": word_counts}
                )


def _expected_counts(
    words: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                lattice = Lattice(rows["word"].to_numpy(zero_copy_only=False), trie)
                word_counts = rows["repeats"].to_numpy()
                counts[:, language] += lattice.expected_counts(
                    probabilities[:, language], word_counts
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
        )

    partial_counts = words.mapInArrow(count_pieces, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalise expected counts into smoothed piece probabilities (the M-step)."""
    language_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled_probs = language_probs.mean(axis=1, keepdims=True)
    language_share = 1 - _POOLED_SHARE - _UNIFORM_SHARE
    return np.float32(
        language_share * language_probs
        + _POOLED_SHARE * pooled_probs
        + _UNIFORM_SHARE / len(counts)
    )
