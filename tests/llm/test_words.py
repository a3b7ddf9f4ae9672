"""Test the tokenization, prefix sum and span helpers shared by the operators."""

from itertools import accumulate

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinwatch.llm import words as words_module
from dinwatch.llm.columns import prefix_scan
from dinwatch.llm.spans import find_matches, redact
from dinwatch.llm.words import decode_texts, split_words, batch_texts
from tests.builders import table


def tokenize_texts(texts):
    tokens = split_words(texts)
    return [
        [
            tokens.vocabulary[i]
            for i in tokens.ids[tokens.bounds[n] : tokens.bounds[n + 1]]
        ]
        for n in range(len(texts))
    ]


@given(st.lists(st.text("aBß1é .,\n😀\0"), min_size=1))
def test_tokenizes_alphanumeric_runs(texts):
    assert tokenize_texts(texts) == [
        regex.findall(r"\w+", text.casefold()) for text in texts
    ]


def test_splits_unspaced_scripts_and_normalizes_compatibility_forms():
    assert tokenize_texts(["漢字abc", "ﬁn ＦＩＮ", ""]) == [
        ["漢", "字", "abc"],
        ["fin", "fin"],
        [],
    ]


def test_replaces_invalid_utf8_bytes():
    # The malformed text is synthetic test data.
    texts = pa.array([b"a\xffb", None]).view(pa.string())
    assert list(decode_texts(texts)) == ["a�b", ""]


def test_batching_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(words_module, "SLICE_CHARS", 5)
    texts = pa.array(["ab", "cdefghij", None, "k"])
    assert list(batch_texts(texts)) == [["ab", "cdefghij"], ["", "k"]]


def test_prefix_scan_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in range(20)]
    result = table(spark, zip(arrays), "v array<int>").select(prefix_scan(F.col("v")))
    assert [row[0] for row in result.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_match_offsets_are_in_code_points(spark):
    df = table(spark, [("😀 12 é345",)], "text string")
    matches = df.select(find_matches(F.col("text"), "[0-9]+")).first()[0]
    assert list(map(tuple, matches)) == [
        (2, 4, "12", "😀 ", " é"),
        (6, 9, "345", " é", ""),
    ]


def test_redact_merges_overlapping_spans(spark):
    spans = [("a", 1, 5), ("b", 2, 3), ("c", 4, 6), ("d", 6, 7)]
    df = table(
        spark,
        [("😀123456789", spans), ("plain", []), (None, [])],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    redacted = df.select(redact(F.col("text"), F.col("spans")))
    assert [row[0] for row in redacted.collect()] == ["😀[A][D]789", "plain", None]
