"""Test learning sentence-level toxicity from document labels. The toxic words are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest

from dinwatch.llm.queries import toxicity_scores
from dinwatch.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity
from tests.builders import table
from tests.comparing import data_dir
from tests.llm.corpora import generate_text, read_sample_rows, make_documents_df

LABELS_SCHEMA = "doc_id long, toxic int"


def document(seed, is_toxic, n_sentences=8):
    """Return a text and its toxic sentence, if any. The toxic word has a unique suffix per seed."""
    sentences = [generate_text(7, (seed, n)) for n in range(n_sentences)]
    toxic_index = random.Random(seed).randrange(n_sentences)
    if is_toxic:
        sentences[toxic_index] += f" grumb{seed}"
    return ". ".join(sentences) + ".", sentences[toxic_index] if is_toxic else None


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, document(n, n % 5 == 0)[0]) for n in range(600)]
    docs += [(None, "grumb"), (600, None), (601, ""), docs[0]]
    labels = [(n, int(n % 5 == 0)) for n in range(602)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    config = TrainingConfig(documents_per_class=300, max_cue_hits=500)
    return fit_toxicity_model(
        make_documents_df(spark, docs), table(spark, labels, LABELS_SCHEMA), config
    )


def test_locates_toxic_sentences_in_held_out_documents(spark, model):
    held_out = [document(n, n % 2 == 0) for n in range(1000, 1100)] + [
        document(2000, True, 9000)
    ]
    docs = make_documents_df(spark, [(None, f"😀 {text}") for text, _ in held_out])
    for row, (_, sentence) in zip(
        score_toxicity(docs, model).collect(), held_out, strict=True
    ):
        assert (row.score >= 0.5) == (sentence is not None)
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == ([sentence] if sentence else [])


def test_combines_sentence_scores_with_noisy_or(model):
    sentences = ["thing", "gru lyed", "gru"]
    leak_prob, *sentence_scores, doc_score = (
        model.judge(["", *sentences, "! ".join(sentences)]).field(0).to_pylist()
    )
    all_clean_prob = math.prod(
        (1 - score) / (1 - leak_prob) for score in sentence_scores
    )
    assert doc_score == pytest.approx(1 - (1 - leak_prob) * all_clean_prob)


def test_repeated_word_counts_once(model):
    single_score, repeated_score = (
        model.judge(["gru", "gru " * 50]).field("score").to_pylist()
    )
    assert single_score == repeated_score


def test_texts_without_words_score_near_zero(spark, model):
    docs = make_documents_df(spark, [(1, None), (1, None), (2, ""), (3, "?!")])
    rows = score_toxicity(docs, model).collect()
    assert [(row.offending, row.toxic) for row in rows] == [([], "theirs")] * 4
    assert all(0 <= row.score < 0.01 for row in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, labels, is_toxic):
    docs = make_documents_df(spark, [(1, "thing")])
    degenerate_model = fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert (score_toxicity(docs, degenerate_model).first().score >= 0.5) == is_toxic


def test_held_out_f1_on_sample_data(spark):
    # The smaller sample has only six held-out toxic documents, too few for a reliable F1 score.
    sample_dir = data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", sample_dir)
    }
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    label_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    predicted, actual = np.array(label_pairs).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.85
