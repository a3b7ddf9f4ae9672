"""Test chunk boundaries, and compare chunk deduplication with a sequential exact-match reference."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dinwatch.llm import joins, line_chunks
from dinwatch.llm.line_chunks import (
    ChunkingConfig,
    fetch_chunks,
    remove_repeated_chunks,
    find_repeated_spans,
)
from dinwatch.llm.queries import texts_without_repeats
from tests.llm.corpora import (
    SAMPLE_DIR,
    generate_text,
    uses_python_worker,
    read_sample_rows,
    make_documents_df,
)


def generate_lines(count, seed):
    return [generate_text(4, (seed, n)) for n in range(count)]


def collect_deduplicated_texts(spark, texts, config=ChunkingConfig()):
    result = remove_repeated_chunks(make_documents_df(spark, enumerate(texts)), config)
    return [text for _, text in sorted(result.select("doc_id", "text").collect())]


def reference_deduplicate(texts):
    """Yield each text with previously seen line pairs and paragraphs removed."""
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        pairs = pairwise(n for n, line in enumerate(lines) if line.strip())
        paragraphs = [(n, n) for n, line in enumerate(lines) if len(line.split()) > 50]
        for first, last in [*pairs, *paragraphs]:
            passage = tuple(lines[first : last + 1])
            if passage in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(passage)
        yield "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )


def test_chunks_are_multiline_and_shift_invariant(spark):
    passage = generate_lines(400, "passage")
    texts = ["\n".join(generate_lines(shift, shift) + passage) for shift in range(5)]
    docs = make_documents_df(spark, enumerate(texts))
    rows = fetch_chunks(docs, find_repeated_spans(docs)).orderBy("span").collect()
    baseline, *shifted = (
        [r.chunk for r in rows if r.document.doc_id == n] for n in range(5)
    )
    assert 35 < len(baseline) < 65
    assert all(chunks == baseline for chunks in shifted)
    assert all("\n" in chunk for chunk in baseline)
    assert [line for chunk in baseline for line in chunk.split("\n")[1:]] == passage[1:]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_keeps_only_first_occurrence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    passage = generate_lines(20, "passage")
    texts = [
        "\n".join(
            generate_lines(n % 7, n) + passage * (n % 3) + generate_lines(n % 5, -n)
        )
        for n in range(40)
    ]
    texts += texts[:6]
    texts += [
        "\n".join(random.Random(n).choices(generate_lines(5, (n, "few")), k=20))
        for n in range(40)
    ]
    expected = {
        doc_id: (deduplicated, deduplicated != text, len(text) - len(deduplicated))
        for doc_id, (text, deduplicated) in enumerate(
            zip(texts, reference_deduplicate(texts))
        )
    }
    result = remove_repeated_chunks(
        make_documents_df(spark, enumerate(texts)).repartition(3)
    )
    actual = {
        r.doc_id: (r.text, r.chunks_removed > 0, r.chars_removed)
        for r in result.collect()
    }
    assert actual == expected
    assert all(
        sum(line in text for text, _, _ in actual.values()) == 1 for line in passage
    )
    assert not uses_python_worker(result)


def test_removes_entire_duplicate_passages_and_preserves_surrounding_text(spark):
    passages = ["\n".join(generate_lines(count, count)) for count in (2, 3, 5, 30_000)]
    passages += [
        "\n\r\n".join(generate_lines(30, "spaced")),
        generate_text(51, "paragraph"),
    ]
    single_line = generate_text(50, "line")
    templates = [f"before {n}\n{{}}\nafter {n}" for n in range(14)]
    texts = list(map(str.format, templates, [*passages, single_line] * 2))
    without_passage = [template.replace("{}\n", "") for template in templates[7:13]]
    assert collect_deduplicated_texts(spark, texts) == [
        *texts[:7],
        *without_passage,
        texts[13],
    ]


def test_minimum_chunk_size_is_configurable(spark):
    texts = ["a\nb", "c\nd\ne", generate_text(99, "paragraph")]
    deduplicated = collect_deduplicated_texts(
        spark, texts * 2, ChunkingConfig(window=3, paragraph_words=None)
    )
    assert deduplicated == [*texts, texts[0], "", texts[2]]
    with pytest.raises(ValueError):
        ChunkingConfig(window=1)


def test_handles_paragraph_nested_in_larger_chunk(spark):
    text = f"a\n{generate_text(99, 'paragraph')}\nb"
    assert collect_deduplicated_texts(
        spark, [text, f"{text}\nc"], ChunkingConfig(window=3, one_in=1)
    ) == [text, "c"]


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_fingerprint", lambda line: F.length(line) % 3)
    texts = ["\n".join(generate_lines(12, n)) for n in range(20)]
    assert collect_deduplicated_texts(spark, [*texts, texts[3]]) == [*texts, ""]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, None),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    rows += [
        (10, "x"),
        (11, "x"),
        (12, "}\n \n"),
        (13, "}\n \n"),
        (14, "A\nb"),
        (15, "a\n\nb"),
    ]
    docs = make_documents_df(spark, [*rows, (16, "\n".join(["again"] * 9))])
    result = remove_repeated_chunks(docs)
    assert set(result.columns) == {*docs.columns, "chunks_removed", "chars_removed"}
    assert [(row.doc_id, row.text) for row in result.orderBy("doc_id").collect()] == [
        (None, ""),
        *rows[1:],
        (16, "again"),
    ]
    assert remove_repeated_chunks(docs.limit(0)).collect() == []


def test_matches_reference_on_sample_data(spark):
    docs = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    result = sorted(texts_without_repeats(spark, SAMPLE_DIR).collect())
    assert [row.text for row in result] == list(
        reference_deduplicate(row["text"] for row in docs)
    )
