"""Test rule-based PII spans against Python regexes, and the span model on held-out sentences.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinwatch.llm.boosting import fit_calibration, fit_trees, sigmoid
from dinwatch.llm.personal_data import find_personal_data, fit_span_model
from dinwatch.llm.personal_examples import generate_synthetic_examples
from dinwatch.llm.queries import personal_data_findings
from tests.builders import table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    uses_python_worker,
    read_sample_rows,
    make_documents_df,
)

FRAGMENTS = [
    *(
        "a",
        "b.c",
        "@",
        "@d.e",
        "_",
        "-",
        ".",
        ".",
        " ",
        "+",
        "+4",
        "(",
        ")",
        "😀",
        "\n",
    ),
    *("1", "25", "0255", "256", "1.2.", "3.4", "4111 1111", "11111111", "41111111"),
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).integers(0, 6, (900, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = fit_trees(features[:600], labels[:600], n_trees=10)
    assert ((trees.margins(features[600:]) > 0) == labels[600:]).all()
    margins_df = table(spark, zip(features.tolist()), "f array<int>").select(
        F.expr(trees.sql("f"))
    )
    assert np.allclose(
        [row[0] for row in margins_df.collect()], trees.margins(features)
    )


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]
    texts += [row["text"] for row in read_sample_rows("documents")] + [
        None,
        "",
        "a@b.c_d@e.f",
    ]
    docs = table(
        spark,
        [(n, text, None, None, 0) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(personal_data_findings(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = reference_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert row[1:5] == tuple(
            sum(s.startswith(r[0]) for s in spans) for r in REFERENCE_RULES
        )
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text or "") or not row.spans
    assert all(
        sum(row[col_index] for row in rows[:3000]) > 20 for col_index in (1, 2, 3, 4)
    )


def test_context_disambiguates_pii_candidates(spark, model):
    expected = {
        "She was born 1984-03-07 there": "She was born [BIRTHDATE] there",
        "The release of 1984-03-07 was late": None,
        "Please call 2025550147 today": "Please call [PHONE] today",
        "Your order 2025550147 has left": None,
        "It was 6625883203433323 again": "It was [CARD] again",
        "Both 6625883203433323 4111111111111111": "Both [CARD] [CARD]",
        "Tracking 6625883203433323 again": None,
        "Try (202) 555-0147, or +1 (202) 555-0148.": "Try [PHONE], or [PHONE].",
        "jo [at] example [dot] org or jo@example.org": "[EMAIL] or [EMAIL]",
        "From 192.0.2.17 and 2001:db8::7 at 12:30:45": "From [IP] and [IP] at 12:30:45",
        "Commit 027aea05eb92c4540861234e6575cd38d7": None,
    }
    result = find_personal_data(make_documents_df(spark, enumerate(expected)), model)
    assert {r.text: r.redacted for r in result.collect()} == {
        t: r or t for t, r in expected.items()
    }
    assert not uses_python_worker(result)


def test_span_accuracy_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(held_out_df, model).select("spans", "truth").collect()
    is_correct = [
        [span[:3] for span in row.spans] == list(map(tuple, row.truth)) for row in rows
    ]
    assert np.mean(is_correct) > 0.96


def test_handles_edge_case_rows(spark, model):
    long_runs = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
    ]
    texts = [None, "", *long_runs, "1.2.3.4 " * 10_000, None]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    rows = find_personal_data(docs, model).collect()
    assert [len(row.spans) for row in rows] == [0, 0, 0, 0, 1, 0, 10_000, 0]
    assert [row.redacted for row in rows[:2]] == [None, ""]
    assert rows[0]["_candidates"] == "theirs"
    assert find_personal_data(docs.limit(0), model).collect() == []
