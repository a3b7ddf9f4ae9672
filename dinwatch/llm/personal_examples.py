"""Synthetic annotated sentences for training the PII model when a corpus has no annotations.

Values are generated from masks, where ``9`` is any digit, ``x`` any letter and ``h`` any
hexadecimal digit. The masks define the labelling policy: unambiguous PII formats mostly appear
without a context cue, while ambiguous formats count as PII only when preceded by one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.functions.draws import RandomSampler
from dinwatch.llm.columns import bind, make_struct
from dinwatch.llm.personal_candidates import IMPERSONAL_CUES, PERSONAL_CUES, passes_luhn
from dinwatch.llm.spans import array_or_empty


class ExampleTemplate(NamedTuple):
    """Masks for one PII kind (``None`` for hard negatives) and the probability of a preceding cue."""

    kind: str | None
    announced: float
    masks: tuple[str, ...]


EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        0.4,
        ("xxxxx.xxxx@xxxxxx.com", "xxx99@xxxx9.xxxxxxx.org", "x_xxxx@xxx.de"),
    ),
    ExampleTemplate(
        "email", 0.4, ("xxxxx [at] xxxxxx [dot] com", "xxxx.xxx(at)xxxxx.org")
    ),
    ExampleTemplate(
        "ip", 0.4, ("199.99.199.9", "99.9.199.99", "219.199.199.199", "10.9.9.99")
    ),
    ExampleTemplate(
        "ip",
        0.4,
        ("2hhh:hhh:hhhh:h:hhh:hhhh:hhh:hhhh", "fe80::hhh:hhhh:hhhh", "2hhh:hhh::h"),
    ),
    ExampleTemplate(
        "card", 0.4, ("4999 9999 9999 9999", "5999-9999-9999-9999", "3799 999999 99999")
    ),
    ExampleTemplate(
        "card", 0.4, ("4999999999999999", "9999999999999999", "379999999999999")
    ),
    ExampleTemplate(
        "phone",
        0.4,
        ("+1 (999) 999-9999", "+44 99 9999 9999", "+49 999 999999", "+3499999999"),
    ),
    ExampleTemplate(
        "phone",
        0.4,
        ("(999) 999-9999", "999-999-9999", "09 99 99 99 99", "0999/9999999"),
    ),
    ExampleTemplate(
        "phone", 1.0, ("9999999999", "999 999 999", "999-9999", "999.999.9999")
    ),
    ExampleTemplate("ssn", 0.5, ("999-99-9999",)),
    ExampleTemplate(
        "iban", 0.5, ("DE99 9999 9999 9999 9999 99", "ES9999999999999999999999")
    ),
    ExampleTemplate("birthdate", 1.0, ("1999-09-19", "19.09.1999", "9/19/1999")),
    ExampleTemplate(
        None, 0.3, ("2099-09-19", "19.09.2099", "9/19/2099", "19:49:39", "1999-2099")
    ),
    ExampleTemplate(
        None,
        0.3,
        ("9999999", "9999999999", "999999999999", "1699999999999", "99999999999999"),
    ),
    ExampleTemplate(
        None,
        0.3,
        ("999 999 999", "9.9999999", "99.999.999 eur", "9999999999999999 bytes"),
    ),
    ExampleTemplate(
        None,
        0.3,
        ("99 99 999 9 99 999", "9 9 9 9 9 9 9", "1999 2099", "978-9-999-99999-9"),
    ),
    ExampleTemplate(
        None,
        0.1,
        ("hhha9999999999fhhh", "hhc9999999999999999e", "hhhe9999999", "99999999bh"),
    ),
    ExampleTemplate(
        None, 0.1, ("hhc379999999999999dhh", "xx4999999999999999", "999999999999999ahh")
    ),
    ExampleTemplate(
        None,
        0.3,
        ("0.9999999999999999", "#9999999999", "99.0.9999.999", "9.999.999.999 km"),
    ),
    ExampleTemplate(
        None,
        1.0,
        ("9999999999999999", "999-999-9999", "999-99-9999", "AB99 9999 9999 9999"),
    ),
)

_FILLER_WORDS = (
    "",
    "and",
    "see",
    "it was",
    "here:",
    "they left.",
    "und",
    "voir",
    "por",
    "of the",
)
_ALPHABETS = {
    "9": "0123456789",
    "x": "abcdefghijklmnopqrstuvwxyz",
    "h": "0123456789abcdef",
}
_INVALID_CARD_RATE = 0.3


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text``, each annotated with its PII ``spans``, if any."""
    sampler = RandomSampler(seed, ("id",))

    def choose(options: Column, salt: str) -> Column:
        return options[sampler.uniform(salt, high=F.size(options)).cast("int")]

    template = F.col("form")
    filler_words = F.lit(list(_FILLER_WORDS))
    has_cue = sampler.uniform("announced") < template["announced"]
    cue = F.when(has_cue, choose(template["cues"], "cue"))
    is_valid_card = (template["kind"] == "card") & ~sampler.happens(
        "mistyped", _INVALID_CARD_RATE
    )
    value = bind(
        _fill_mask(choose(template["masks"], "mask"), seed),
        lambda filled: F.when(is_valid_card, _with_check_digit(filled)).otherwise(
            filled
        ),
    )
    templates = F.array(*map(_as_literal, EXAMPLE_TEMPLATES))
    parts = (
        spark.range(count)
        .withColumn("form", choose(templates, "form"))
        .select(
            template["kind"].alias("kind"),
            F.concat_ws(" ", choose(filler_words, "opening"), cue, F.lit("")).alias(
                "opening"
            ),
            value.alias("value"),
            F.concat(F.lit(" "), choose(filler_words, "ending")).alias("ending"),
        )
    )
    start = F.length("opening")
    span = make_struct(kind=F.col("kind"), start=start, end=start + F.length("value"))
    return parts.select(
        F.concat("opening", "value", "ending").alias("text"),
        array_or_empty(F.col("kind").isNotNull(), F.array(span)).alias("spans"),
    )


def _as_literal(form: ExampleTemplate) -> Column:
    return make_struct(
        kind=F.lit(form.kind).cast("string"),
        announced=F.lit(form.announced),
        masks=F.lit(list(form.masks)),
        cues=F.lit(list(PERSONAL_CUES.get(form.kind, IMPERSONAL_CUES))),
    )


def _fill_mask(mask: Column, seed: int) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(_ALPHABETS)), F.lit(list(_ALPHABETS.values()))
    )

    def fill_char(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        offset = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), index), F.length(alphabet))
        return alphabet.substr(offset.cast("int") + 1, F.lit(1))

    return F.array_join(F.transform(F.split(mask, ""), fill_char), "")


def _with_check_digit(number: Column) -> Column:
    prefix = F.left(number, F.length(number) - 1)
    candidates = F.transform(
        F.lit(list(_ALPHABETS["9"])), lambda digit: F.concat(prefix, digit)
    )
    return F.filter(candidates, passes_luhn)[0]
