"""Test MinHash signatures against exact weighted Jaccard, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dinwatch.llm import joins
from dinwatch.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
    group_similar_bags,
)
from dinwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from dinwatch.llm.words import sizes_to_offsets, hash_strings
from tests.llm.corpora import (
    find_connected_components,
    generate_text,
    make_documents_df,
    words,
)


def bag_of(text):
    tokens = text.split()
    return Counter(zip(*(tokens[offset:] for offset in range(min(5, len(tokens))))))


def weighted_jaccard(first, second):
    return (first & second).total() / (first | second).total()


def as_bags(counters):
    shingles = hash_strings(str(key) for counter in counters for key in counter)
    counts = np.array([count for counter in counters for count in counter.values()])
    return ShingleBags(
        shingles, counts, sizes_to_offsets([len(counter) for counter in counters])
    )


def generate_near_duplicates():
    """Generate randomly edited copies of texts, with many transitive matches and near misses."""
    rng, texts = random.Random(0), []
    for group_id, size in enumerate([1, 2, 3, 8, 20, 120]):
        variants = [words(100, group_id) + words(20, "shared by all")]
        while len(variants) < size:
            variant = list(rng.choice(variants))
            for _ in range(rng.randrange(5)):
                variant[rng.randrange(len(variant))] = f"x{rng.randrange(10**6)}"
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def reference_clusters(texts):
    bags = [bag_of(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return find_connected_components(ids, edges)


@pytest.mark.parametrize(
    "first, second",
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 5}, {"a": 7}),
        ({"a": 700, "b": 3}, {"a": 1000, "b": 300}),
        ({"a": 3, "b": 11, "c": 1}, {"a": 4, "b": 9, "d": 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard(first, second):
    salted_bags = [
        {(n, key): bag[key] for key in bag}
        for n in range(200)
        for bag in (first, second)
    ]
    signatures = compute_signatures(as_bags(salted_bags), 128)
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    expected = weighted_jaccard(Counter(first), Counter(second))
    assert agreement.mean() == pytest.approx(expected, abs=0.012)
    assert agreement.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(50, 1),
        "la " * 5000,
        "short one",
        "",
        generate_text(3000, 2),
    ]
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(build_shingle_bags([text], 5), 64)[0], signature
        )


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive():
    base = words(104, 0)
    at_threshold = " ".join(base[:84])
    below_threshold = " ".join(base[21:])
    texts = [
        " ".join(base),
        at_threshold,
        below_threshold,
        "la " * 104,
        "la " * 83,
        "",
        "",
    ]
    assert group_similar_bags(build_shingle_bags(texts, 5), 0.8).tolist() == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("tile_chars, broadcast_bytes", [(10**6, 2**20), (12_000, -1)])
def test_clusters_match_brute_force(spark, monkeypatch, tile_chars, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = generate_near_duplicates()
    expected = reference_clusters(texts)
    sizes = Counter(expected.values())
    assert max(sizes.values()) > 20 and len(sizes) > 20
    docs = make_documents_df(spark, enumerate(texts))
    rows = find_duplicate_classes(
        docs, SimilarityConfig(tile_chars=tile_chars)
    ).collect()
    assert sorted(rows) == [
        (n, min_id, sizes[min_id], n == min_id) for n, min_id in expected.items()
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    long_text = generate_text(40_000, "long")
    expected = [
        (1, None),
        (3, "!"),
        (4, "?"),
        (5, "Two words"),
        (7, long_text),
        (7, "x"),
        (None, "y"),
    ]
    duplicates = [
        (2, ""),
        (None, "!"),
        (6, "two, WORDS"),
        (8, f"{long_text} end"),
        (4, "?"),
        (None, "y"),
    ]
    docs = make_documents_df(spark, duplicates + expected)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
