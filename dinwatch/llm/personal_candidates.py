"""Candidate span generation and feature extraction for PII detection.

The patterns use possessive quantifiers and lookbehinds wherever these do not change the matches,
so long runs of digits or letters are scanned in linear time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.llm.columns import make_struct
from dinwatch.llm.spans import find_matches, array_or_empty

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")

# Context keywords that indicate each kind of PII, and those that indicate a non-PII number.
PERSONAL_CUES = {
    "email": ("mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": ("card", "visa", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "handy"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birthdate": ("born", "birth", "dob", "geboren", "naissance", "nacimiento"),
}
IMPERSONAL_CUES = (
    *("order", "invoice", "serial", "tracking", "isbn", "sku", "ticket"),
    *("version", "build", "release", "section", "total", "timestamp", "updated"),
)


def extract_digits(value: Column) -> Column:
    """Remove everything but ASCII digits from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of a string pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(extract_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    return _has_digits(16, 19)(value) & passes_luhn(value)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose ``plausible`` matches are candidates. ``certain`` ones are PII regardless of score."""

    kind: str
    pattern: str
    hint: str
    plausible: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


_MAILBOX = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        certain=_is_ip_address,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _has_digits(12, 19), _is_card_number
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        _has_digits(6, 17),
        _has_digits(8, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        hint=r"[\[(](?i:at)",
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", hint="[0-9]{13}"),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])", hint=":"
    ),
    CandidateGenerator(
        "phone", r"\(?[0-9]++(?:(?:\) ?|[ ./-])[0-9]++)*+", "[0-9]", _has_digits(7, 13)
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        hint="[0-9][ -][0-9]",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        "[A-Z][0-9]",
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        hint="[0-9][./-][0-9]",
    ),
)

# Every candidate contains one of these characters, so a single regex search skips plain prose.
_ANY_HINT = r"[0-9@:(\[]"
_MAX_FEATURE_VALUE = 64


def find_pii_candidates(text: Column) -> Column:
    """Return candidate PII spans, which may overlap, with their ``certain`` flag and ``features``."""
    matches = F.concat(
        *[_find_candidates(text, index) for index in range(len(GENERATORS))]
    )
    candidates = F.transform(
        matches,
        lambda candidate: make_struct(
            kind=candidate["kind"],
            start=candidate["match"]["start"],
            end=candidate["match"]["end"],
            certain=candidate["certain"],
            features=_candidate_features(candidate),
        ),
    )
    return array_or_empty(text.rlike(_ANY_HINT), candidates)


def _find_candidates(text: Column, generator_index: int) -> Column:
    generator = GENERATORS[generator_index]
    matches = find_matches(text, generator.pattern, generator.hint)
    return F.transform(
        F.filter(matches, lambda match: generator.plausible(match["value"])),
        lambda match: make_struct(
            generator=F.lit(generator_index),
            kind=F.lit(generator.kind),
            certain=generator.certain(match["value"]),
            is_announced=_has_cue(match["before"], PERSONAL_CUES[generator.kind]),
            match=match,
        ),
    )


def _has_cue(context: Column, cues: tuple[str, ...]) -> Column:
    return context.rlike(
        rf"(?i)\b(?:e-?)?(?:{'|'.join(cues)})(?:s|ed|day|ephone|efon)?\b"
    )


def _candidate_features(candidate: Column) -> Column:
    value, before, after = (
        candidate["match"][field] for field in ("value", "before", "after")
    )
    format_features = [
        candidate["generator"],
        candidate["certain"],
        F.length(value),
        F.length(extract_digits(value)),
        *[
            F.regexp_count(value, F.lit(separator))
            for separator in (" ", "-", r"\.", ":", r"\(", "/")
        ],
        _has_digits(12, 19)(value) & passes_luhn(value),
        value.startswith("0"),
        value.rlike("^[3-6]"),
    ]
    context_features = [
        candidate["is_announced"],
        _has_cue(before, IMPERSONAL_CUES),
        before.rlike(r"[\p{L}0-9_#]\z|[0-9][.,]\z"),
        after.rlike(r"^(?:[\p{L}0-9_]|[.,][0-9])"),
        after.rlike(r"(?i)^ ?(?:usd|eur|kg|km|ms|bytes)\b"),
    ]
    features = F.array(
        *[feature.cast("int") for feature in format_features + context_features]
    )
    return F.transform(
        features, lambda feature: F.least(feature, F.lit(_MAX_FEATURE_VALUE))
    )
