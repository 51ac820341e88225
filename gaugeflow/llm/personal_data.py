"""PII detection using regex patterns, checksums and context words, with native Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import bind_once, text_or_empty
from gaugeflow.llm.spans import mask_spans, find_matches

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.25
# Context words suggesting that a nearby number is not a personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "version",
)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``pattern`` finds candidate spans and ``confirms`` validates the matched text. A valid span gets
    the base ``score``, boosted if any of the ``context_words`` appears nearby. As a prefilter, the
    pattern only runs on texts that contain at least one of the characters in ``needs``.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: str
    needs: str = "0123456789"


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used for card numbers."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term.try_cast("int"))
        % 10
        == 0
    )


def passes_mod97(iban: Column) -> Column:
    """Return whether an IBAN passes the ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    return bind_once(
        _extract_digits(value), lambda d: F.length(d).between(13, 19) & passes_luhn(d)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    patterns = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    # An IBAN without spaces has an unambiguous end, so it can be matched for unlisted countries.
    patterns.append("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
    return (
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"
    )


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long
# runs. Base scores of 0.75 or higher meet MIN_SCORE even after the context penalty.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        "contact correo courriel email mail write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.75,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        0.8,
        "amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.75,
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
        needs="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.(-]|[0-9)]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{2,8}+(?:[\x20.-][0-9]{2,4}+){0,3}+(?![\x20.-]?[0-9])",
        _is_phone,
        0.3,
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
)


def find_personal_data(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans in a text as an array of ``kind, start, end, score`` structs.

    Each recognizer independently finds leftmost, non-overlapping matches. A candidate that fails
    validation is dropped, and its substrings are not retried. Context words within
    :data:`CONTEXT_CHARS` of a span raise or lower its score, and spans below ``min_score`` are
    filtered out. Spans are ordered by recognizer, then by start offset. Text that matches two
    recognizers is reported under both.

    Null or empty text yields no spans. Rows are processed independently, so duplicate rows and
    other columns do not affect the result.
    """

    def find_all_spans(full_text: Column) -> Column:
        spans = F.concat(
            *[
                _find_recognizer_spans(full_text, recognizer)
                for recognizer in recognizers
            ]
        )
        return F.filter(spans, lambda span: span["score"] >= min_score)

    return bind_once(text_or_empty(text), find_all_spans)


def redact_personal_data(
    df: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span in a column with a tag such as ``[EMAIL]``. Nulls are preserved."""
    spans = find_personal_data(text, min_score=min_score)
    return mask_spans(
        df, text, spans, lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        def has_context_word(words: Sequence[str]) -> Column:
            context = F.concat_ws(" ", match["before"], match["after"])
            return context.rlike(rf"(?iu)(?<!\pL)(?:{'|'.join(words)})(?!\pL)").cast(
                "int"
            )

        score = (
            recognizer.score
            + CONTEXT_BONUS * has_context_word(recognizer.context_words.split())
            - CONTEXT_PENALTY * has_context_word(NON_PII_CONTEXT_WORDS)
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.least(F.round(score, 6), F.lit(1.0)).alias("score"),
        )

    passes_prefilter = F.exists(
        F.lit(list(recognizer.needs)), lambda char: text.contains(char)
    )
    candidates = find_matches(text, recognizer.pattern, CONTEXT_CHARS)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.confirms(match["value"])
    )
    return F.when(passes_prefilter, F.transform(valid_matches, score_match)).otherwise(
        F.array()
    )
