"""Candidate span generation and feature extraction for PII detection.

The patterns use possessive quantifiers that only start at the beginning of a run of matching
characters, so matching takes linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    forall,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    substr,
    transform,
    when,
)

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

_CONTEXT_CHARS = 32
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key"
# A text must contain at least one of these characters for any generator to match.
_PREFILTER_PATTERN = r"[0-9@=:\[({]"
# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv[46]|address|host|client|login",
    "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": "ssn|social|taxpayer|tin",
    "secret": f"{_SECRET_NAMES}|key|bearer|credentials?",
}
_NON_PII_KEYWORDS = (
    "version|release|build|order|invoice|isbn|sku|serial|part|ticket|tracking|commit|sha[0-9]*"
    "|md5|checksum|digest|total|price|pages?|section|chapter|dated?|years?|score"
)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10


def iban_remainder(value: Column) -> Column:
    """Return the ISO 13616 mod-97 remainder, which is 1 when the IBAN check digits are valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    compact = regexp_replace(value, "[^0-9A-Z]+", "")
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: _make_digit_count_validator(min_digits, max_digits)(value) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a regex.

    ``is_well_formed`` is a model feature. If ``certain`` is set, well-formed matches are accepted
    regardless of the model score.
    """

    kind: str
    pattern: str
    is_well_formed: Callable[[Column], Column] = _make_regex_validator("")
    certain: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        certain=True,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", _make_card_validator(16, 19), certain=True
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        certain=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[({{](?i:at)[\])}}] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[({](?i:dot)[\])}] ?)[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        _make_regex_validator("::|^(?:[^:]+:){7}"),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5})"
        r"(?![0-9])",
        _make_card_validator(13, 19),
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9(])(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+"
        r"(?:[ .-][0-9]{2,4}+){0,3}+(?!\w)",
        _make_digit_count_validator(9, 12),
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _make_regex_validator(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++=?=?",
        _make_regex_validator("^(?:AKIA|gh[opsu]_|sk[-_]|xox[abp]-|eyJ)"),
    ),
    CandidateGenerator(
        "secret",
        rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)[^\s"']{{6,}}+""",
        _make_regex_validator(r"^(?=\P{L}*+\p{L})(?=\D*+\d)"),
    ),
)


def generate_candidates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct key and candidate span; ``key_columns`` must identify the text.

    Each row has the ``kind``, the code point range ``[start, end)``, an ``is_certain`` flag and a
    ``features`` array. Candidates from different generators may overlap.
    """
    generator_matches = array(
        *[_extract_matches_and_gaps(generator) for generator in CANDIDATE_GENERATORS]
    )
    candidates_df = (
        df.filter(col("text").rlike(_PREFILTER_PATTERN))
        .select(*key_columns, posexplode(generator_matches).alias("generator", "found"))
        .select(
            *key_columns,
            "generator",
            posexplode(_add_match_context(col("found"))).alias("number", "match"),
        )
        .select(*key_columns, "generator", "number", "match.*")
        .distinct()
    )
    # Regex extraction returns no offsets, so use a running sum of gap and match lengths.
    match_window = Window.partitionBy(*key_columns, "generator").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(match_window)
    is_certain = col("well_formed") & _dispatch_by_generator(
        lambda generator: lit(generator.certain)
    )
    return (
        candidates_df.withColumns(
            {
                "end": end,
                "kind": _dispatch_by_generator(lambda generator: lit(generator.kind)),
                "well_formed": _dispatch_by_generator(
                    lambda generator: generator.is_well_formed(col("value"))
                ),
            }
        )
        .fillna({"well_formed": False})
        .select(
            *key_columns,
            "kind",
            (col("end") - length("value")).alias("start"),
            "end",
            is_certain.alias("is_certain"),
            array(*[feature.cast("double") for feature in _build_features()]).alias(
                "features"
            ),
        )
    )


def _extract_matches_and_gaps(generator: CandidateGenerator) -> Column:
    values = regexp_extract_all("text", lit(generator.pattern), 0)
    matches = struct(
        values.alias("values"), split("text", generator.pattern).alias("gaps")
    )
    return when(col("text").rlike(generator.pattern), matches)


def _add_match_context(matches: Column) -> Column:
    def build_match_struct(value: Column, index: Column) -> Column:
        before = get(matches["gaps"], index)
        after = get(matches["gaps"], index + 1)
        return struct(
            value.alias("value"),
            length(before).alias("gap"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(after, lit(_CONTEXT_CHARS)).alias("after"),
        )

    return transform(matches["values"], build_match_struct)


def _dispatch_by_generator(value: Callable[[CandidateGenerator], Column]) -> Column:
    cases = (
        when(col("generator") == index, value(generator))
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    )
    return coalesce(*cases)


def _build_features() -> list[Column]:
    value = col("value")
    before = col("before")
    after = col("after")

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", ""))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        *[col("generator") == index for index in range(len(CANDIDATE_GENERATORS))],
        col("well_formed"),
        length(value),
        *map(count_chars, ("0-9", "a-z", "A-Z", "g-zG-Z", " ", ".", r"\-", ":", "()")),
        value.rlike("^[2-6]"),
        value.rlike(r"^\(?0"),
        value.rlike(r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(
            r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}"
        ),
    ]
    context_features = [
        _dispatch_by_generator(
            lambda generator: is_preceded_by(_CONTEXT_KEYWORDS[generator.kind])
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w/#.$€£-]\z"),
        after.rlike(r"\A(?:[\w/]|[.,-]\w)"),
        after.rlike(r"(?i)\A ?(?:[%€$]|(?:eur|usd|km|kg|ms|bytes|units|people)\b)"),
    ]
    return [*format_features, *context_features]
