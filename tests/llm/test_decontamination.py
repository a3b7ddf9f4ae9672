"""Test the pigeonhole search against a full dynamic-programming edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dinwatch.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from dinwatch.llm.edit_search import ItemIndex, closest_match
from dinwatch.llm.queries import benchmark_leaks
from tests.builders import table
from tests.llm.corpora import (
    SAMPLE_DIR,
    generate_text,
    read_sample_rows,
    make_documents_df,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def edit_distances_by_end(pattern, text, anchored=False):
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert closest_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("error_rate", [0, 0.125, 0.25, 0.5])
def test_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(error_rate)
    items = [rng.choices("abc", k=rng.randint(4, 17)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randrange(70)) for _ in range(60)]
    index = ItemIndex(list(enumerate(map(" ".join, items))), error_rate, min_words=1)
    results = index.search(list(map(" ".join, texts)))
    assert any(results)
    for text, leaks in zip(texts, results):
        min_distances = [min(edit_distances_by_end(item, text)) for item in items]
        expected = {
            n: d for n, d in enumerate(min_distances) if d <= len(items[n]) * error_rate
        }
        assert {leak.item_id: leak.distance for leak in leaks} == expected
        for item_id, distance, start, end in leaks:
            passage = " ".join(text)[start:end].split()
            assert (
                edit_distances_by_end(items[item_id], passage, anchored=True)[-1]
                == distance
            )


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_edge_case_rows(spark, block_chars):
    item = words(20, "item", "de")
    null_id_item = generate_text(12, "other")
    benchmark = [(1, " ".join(item))] * 2 + [
        (None, null_id_item),
        (3, None),
        (4, "?"),
        (5, "Yes"),
    ]
    expected = {
        "😀 " + ",\n".join(item).upper(): [(1, 0)],
        " ".join("x" if n % 4 == 1 else word for n, word in enumerate(item)): [(1, 5)],
        " ".join(["x"] * 6 + item[6:]): [],
        f"{generate_text(60_000, 0)} {null_id_item} {' '.join(item[1:])}": [
            (None, 0),
            (1, 1),
        ],
        "yes!": [(5, 0)],
        "yes, it is": [],
        "": [],
        None: [],
    }
    docs = make_documents_df(spark, [(None, text) for text in expected] * 2)
    args = table(spark, benchmark, ITEMS_SCHEMA), MatchConfig(block_chars=block_chars)
    rows = find_leaks(docs, *args).collect()
    assert len(rows) == 2 * len(expected)
    assert {row.text: [leak[:2] for leak in row.leaks] for row in rows} == expected
    clean_df = drop_contaminated(docs, *args)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, 8)


@pytest.mark.parametrize("block_chars", [10**6, 20])
def test_short_items_in_longer_texts_are_reported_separately(spark, block_chars):
    item = generate_text(5, "short")
    docs = make_documents_df(
        spark,
        enumerate([f"So {item}.", item, f"So {generate_text(4, 'short')} x", None]),
    )
    args = table(spark, [(7, item)], ITEMS_SCHEMA), MatchConfig(block_chars=block_chars)
    rows = find_leaks(docs, *args).orderBy("doc_id").collect()
    assert [row.short_quotes for row in rows] == [
        [(7, 0, 3, 3 + len(item))],
        [],
        [],
        [],
    ]
    assert [row.leaks for row in rows] == [[], [(7, 0, 0, len(item))], [], []]
    clean_df = drop_contaminated(docs, *args, drop_short_quotes=True)
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_report_flags_short_quotes(spark, tmp_path):
    item = generate_text(3, "short")
    docs = make_documents_df(spark, [(1, f"So {item}."), (2, "So.")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(7, item)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = benchmark_leaks(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.quotes_short_item for row in rows} == {1: True, 2: False}


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a")])
    benchmark = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_leaks(docs, benchmark.limit(0)).first().leaks == []
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_flags_verbatim_leaks_in_sample_data(spark):
    items = [row["text"] for row in read_sample_rows("benchmark")]
    docs = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    verbatim_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    rows = benchmark_leaks(spark, SAMPLE_DIR).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs)
    assert verbatim_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.2 * len(
        verbatim_ids
    )
