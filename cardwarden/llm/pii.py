"""Shuffle-free PII detection and redaction using built-in Spark expressions.

A regular expression finds candidate spans, a checksum or range check validates them, and nearby
context words raise or lower their scores. The patterns run in linear time and never recurse, so
they are safe on long runs of digits or letters.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import spans
from cardwarden.llm.documents import sanitize_text, with_text

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.4


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type: a Java regex, an optional validator and scoring settings."""

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    words_for: Sequence[str] = ()
    words_against: Sequence[str] = ()


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric string has valid IBAN check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(
        False
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    account = F.replace(value, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


# These score high enough to be reported in any context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        words_for=("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        confirms=_is_ip_address,
        words_for=("ip", "address", "host", "server", "client"),
        words_against=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        confirms=_is_card_number,
        words_for=("card", "credit", "debit", "visa", "mastercard", "payment"),
        words_against=("order", "tracking", "isbn", "imei", "serial"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirms=_is_phone_number,
        words_for=("phone", "call", "tel", "mobile", "fax"),
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?![A-Za-z0-9])",
        score=0.8,
        confirms=_is_iban,
        words_for=("iban", "account", "bank", "transfer"),
    ),
    # The last two patterns are prone to false positives, so they require a nearby context word.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        confirms=_is_social_security_number,
        words_for=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|(?<![0-9-])[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        score=0.3,
        words_for=("phone", "call", "tel", "mobile", "fax"),
    ),
)


def find_pii_spans(
    text: Column | str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `score`), ordered by recognizer, then start.

    Recognizers run independently, so their spans may overlap. A match that fails validation is
    dropped, and its substrings are not rescanned.
    """

    def apply_recognizer(clean_text: Column, recognizer: Recognizer) -> Column:
        matches = spans.find_matches(clean_text, recognizer.pattern, CONTEXT_CHARS)
        if recognizer.confirms:
            matches = F.filter(
                matches, lambda match: recognizer.confirms(match["value"])
            )
        return F.transform(matches, lambda match: _score_match(match, recognizer))

    scored_spans = spans.bind_once(
        sanitize_text(text),
        lambda t: F.concat(*(apply_recognizer(t, r) for r in recognizers)),
    )
    return F.filter(scored_spans, lambda span: span["score"] >= min_score)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a `pii` column with the `find_pii_spans` result for each row's full text.

    Null and empty texts have no spans. Rows are processed independently, so null ids and duplicate
    rows each get the result for their own text. Empty input produces empty output.
    """
    return docs.withColumn("pii", find_pii_spans("text", recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by `find_pii` with `[kind]`, preserving all rows and columns."""
    pii_spans = find_pii_spans("text", recognizers, min_score)
    return with_text(
        docs, spans.bind_once(pii_spans, lambda s: spans.redact(F.col("text"), s))
    )


def _score_match(match: Column, recognizer: Recognizer) -> Column:
    def context_contains(words: Sequence[str]) -> Column:
        if not words:
            return F.lit(0)
        return (
            match["context"]
            .rlike(rf"(?i)\b({'|'.join(map(re.escape, words))})\b")
            .cast("int")
        )

    support = context_contains(recognizer.words_for) - context_contains(
        recognizer.words_against
    )
    score = F.round(recognizer.score + CONTEXT_WEIGHT * support, 6)
    return F.struct(
        F.lit(recognizer.kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)).alias("score"),
    )
