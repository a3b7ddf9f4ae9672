"""Test the pipeline end to end on a corpus with one case for each stage."""

import corpus_pipeline
from tests.builders import table
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(20, "benchmark item")
PASSAGE = "\n".join(generate_text(6, ("passage", n)) for n in range(30))


def write_tables(spark, input_dir, rows):
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(str(input_dir / "documents.parquet"))
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(input_dir / "benchmark.parquet"))
    return docs


def test_applies_all_stages(spark, tmp_path):
    long_text = generate_text(30_000, "long")
    clean = {
        1: generate_text(200, 1),
        2: generate_text(200, 2, "de"),
        3: PASSAGE,
        4: long_text,
        None: generate_text(50, 0),
    }
    partial_duplicates = {5: f"{generate_text(300, 5)}\n{PASSAGE}"}
    rejected = {
        10: None,
        11: "",
        12: "1 2 3",
        13: PASSAGE,
        14: f"{long_text} more",
        15: f"So {BENCHMARK_ITEM}.",
    }
    rows = [
        (doc_id, text, {2: "de", 4: None}.get(doc_id, "en"), None, len(text or ""))
        for doc_id, text in (clean | partial_duplicates | rejected).items()
    ]
    docs = write_tables(spark, tmp_path, rows + rows[:1])
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus.columns == docs.columns

    first_copies = corpus.filter("copy = 1").collect()
    texts = {row.doc_id: row.text for row in first_copies}
    assert len(first_copies) == len(texts)
    assert texts.pop(5) == generate_text(300, 5)
    assert texts == clean
    assert all(
        row.n_chars == len(row.text) and row["row"] == "theirs" for row in first_copies
    )
    assert len(first_copies) < corpus.count() < 2 * len(first_copies)


def test_handles_empty_input(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert (corpus.columns, corpus.count()) == (docs.columns, 0)
