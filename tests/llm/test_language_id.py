"""Test lattice sums against brute force, and language predictions against held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from dinwatch.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from dinwatch.llm.lattice import MAX_RUN_BYTES, Lattice, PieceTrie
from dinwatch.llm.queries import document_languages
from tests.builders import table
from tests.llm.corpora import (
    SAMPLE_DIR,
    SYLLABLES,
    generate_text,
    read_sample_rows,
    make_documents_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"abab", b"bbb"]
WORDS = [b"ababa", b"", b"b", b"abbbab", b"aaaa", b"babababab"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[n]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, lang), lang) for lang in SYLLABLES for n in range(12)
    ]
    edge_cases = [
        (None, generate_text(9, 0), "en"),
        (1, None, "de"),
        (2, "", "ru"),
        (3, generate_text(9, 1), None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows + edge_cases * 2, LABELLED_SCHEMA))
    )


def test_forward_algorithm_sums_over_all_segmentations():
    trie = PieceTrie.of(PIECES)
    probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.lengths)), 11).T
    expected = [
        [
            sum(
                math.prod(column[piece_ids])
                for piece_ids in enumerate_segmentations(word)
            )
            for column in probs.T
        ]
        for word in WORDS
    ]
    assert np.allclose(Lattice(WORDS, trie).log_likelihoods(probs), np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    trie = PieceTrie.of(PIECES)
    probs = np.random.default_rng(1).dirichlet(np.ones(len(trie.lengths)))
    expected = np.zeros(len(probs))
    for word_count, word in enumerate(WORDS, 1):
        total = sum(
            math.prod(probs[piece_ids]) for piece_ids in enumerate_segmentations(word)
        )
        for piece_ids in enumerate_segmentations(word):
            for piece_id, piece_count in Counter(piece_ids).items():
                expected[piece_id] += (
                    word_count * piece_count * math.prod(probs[piece_ids]) / total
                )
    counts = Lattice(WORDS, trie).expected_counts(probs, np.arange(1, len(WORDS) + 1))
    assert np.allclose(counts, expected)


@pytest.mark.parametrize("chance", [1e-9, 1.0])
def test_scores_long_word_without_truncation(chance):
    trie = PieceTrie.of([])
    length = 100 * MAX_RUN_BYTES + 1
    score = Lattice([b"z" * length], trie).log_likelihoods(np.full((256, 1), chance))
    assert score.item() == pytest.approx(length * math.log(chance), abs=1e-6)


def test_handles_edge_case_rows(spark, model):
    mostly_russian = generate_text(300, 1) + " " + generate_text(40_000, 1, "ru")
    texts = [
        generate_text(8, 99, "de").upper(),
        mostly_russian,
        "sch" * 50_000,
        None,
        "",
        "12 + 3 = ²",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts * 2])
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == [
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ] * 2
    assert [round(row.score, 2) for row in rows] == [1, 1, 1, 0, 0, 0] * 2
    assert {row["language"] for row in rows} == {"theirs"}
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 6)
    assert identify_languages(docs.limit(0), model).collect() == []


def test_breaks_ties_alphabetically(spark, model):
    row = identify_languages(make_documents_df(spark, [(1, "x1")]), model).first()
    assert (row.lang_pred, row.score) == ("de", pytest.approx(1 / 3, abs=1e-5))


def test_filters_out_unseen_language(spark, model):
    docs = make_documents_df(spark, [(1, "Καλημέρα σας, τι κάνετε σήμερα; " * 50)])
    row = identify_languages(docs, model).first()
    assert row.lang_pred in SYLLABLES and row.score < 0.01
    assert filter_by_language_score(docs, model).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    docs = table(spark, [(1, "thing", None), (2, "42", None)], LABELLED_SCHEMA)
    untrained_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [1]


def test_held_out_accuracy_on_sample_data(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = document_languages(spark, SAMPLE_DIR).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
