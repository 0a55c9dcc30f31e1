"""Detect PII by matching regexes, validating the matches and scoring them by context keywords.

All steps are row-level Spark expressions, so there is no shuffle. The patterns use possessive
quantifiers and match only at the start of a run of their characters, which keeps time linear and
stack depth constant for texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.columns import let, running_sums, text_or_empty, unwrap_row, wrap_row

FINDINGS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Keywords suggesting that a nearby number is an ordinary identifier rather than PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_IP_ADDRESS_WORDS = ("address", "client", "host", "ip", "ipv4", "ipv6", "server")
_BANK_WORDS = ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer")
# Country codes by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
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
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Detector:
    """Detection settings for one kind of PII.

    ``clue`` is a cheap prefilter regex that must match any text containing a ``pattern`` match.
    ``prior`` is a validated match's score before context adjustment. If ``certain`` is set,
    validated matches are reported regardless of score.
    """

    kind: str
    pattern: str
    clue: str
    confirm: Callable[[Column], Column]
    prior: float
    context: Sequence[str]
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_fn(F.ascii(digit) - 48, index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn check digit of a card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    return _digit_sum(F.reverse(digits), luhn_term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN written without spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_letter = remainder * 100 + code - 55
        with_digit = remainder * 10 + code - 48
        return F.when(code >= 65, with_letter).otherwise(with_digit) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, max_digits)
        & passes_luhn(digits),
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(match: Column) -> Column:
    num_groups = F.regexp_count(match, F.lit("[^:]+"))
    num_double_colons = F.regexp_count(match, F.lit("::"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & (num_groups < 8)
    )


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_routing_number(match: Column) -> Column:
    weights = F.lit([3, 7, 1])
    return (
        _digit_sum(match, lambda digit, index: digit * F.get(weights, index % 3)) % 10
        == 0
    )


# Matches a number only if it neither adjoins a word character nor is part of a longer number.
_STANDALONE_TEMPLATE = r"(?<![\w+])(?<![0-9)][ .-]){}(?![ .-]?[0-9]|\w)"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])++"
# The country-specific length is the only way to distinguish an IBAN's last group from the next word.
_IBAN_PATTERNS = (
    *(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
)

DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirm=lambda match: F.lit(True),
        prior=0.85,
        context=("contact", "correo", "courriel", "email", "mail", "mailto"),
        certain=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue="[0-9]",
        confirm=_is_ipv4,
        prior=0.6,
        context=_IP_ADDRESS_WORDS,
        certain=True,
    ),
    Detector(
        "card",
        _DIGIT_RUN,
        clue="[0-9]",
        confirm=_make_card_validator(16, 19),
        prior=0.75,
        context=_CARD_WORDS,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(8, 15),
        prior=0.65,
        context=_PHONE_WORDS,
        certain=True,
    ),
    Detector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(_IBAN_PATTERNS)})(?!\w)",
        clue="[0-9]",
        confirm=_is_iban,
        prior=0.85,
        context=_BANK_WORDS,
    ),
    Detector(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){1,7}(?!:*+\w)",
        clue=":",
        confirm=lambda match: match.rlike("[0-9]{2}.*:") & _is_ipv6(match),
        prior=0.45,
        context=_IP_ADDRESS_WORDS,
    ),
    Detector(
        "local_phone",
        _STANDALONE_TEMPLATE.format(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        clue="[0-9]",
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        prior=0.4,
        context=_PHONE_WORDS,
    ),
    Detector(
        "routing_number",
        _STANDALONE_TEMPLATE.format("[0-9]{9}"),
        clue="[0-9]",
        confirm=_is_routing_number,
        prior=0.2,
        context=("aba", "routing", *_BANK_WORDS),
    ),
    Detector(
        "short_card",
        _DIGIT_RUN,
        clue="[0-9]",
        confirm=_make_card_validator(13, 15),
        prior=0.35,
        context=_CARD_WORDS,
    ),
    Detector(
        "ssn",
        _STANDALONE_TEMPLATE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        clue="[0-9]",
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        prior=0.4,
        context=("social security", "ssn", "taxpayer"),
    ),
)


def detect_pii(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``findings`` array of structs with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code point positions, with ``end`` exclusive. Findings are ordered by
    detector and then by start. Each detector takes the leftmost non-overlapping matches, and a
    match that fails validation is dropped without retrying its substrings. Findings of different
    kinds may overlap. Null or empty text has no findings.
    """
    prefilters = list(dict.fromkeys(detector.clue for detector in detectors))
    text = text_or_empty()
    flagged = wrap_row(
        docs, text=text, clues=F.array(*(text.rlike(pattern) for pattern in prefilters))
    )
    findings_by_kind = (
        F.when(
            F.col("clues")[prefilters.index(d.clue)],
            _run_detector(F.col("text"), d, min_score),
        )
        .otherwise(F.array())
        .cast(FINDINGS_SCHEMA)
        for d in detectors
    )
    return unwrap_row(flagged, findings=F.concat(*findings_by_kind))


def _run_detector(text: Column, detector: Detector, min_score: float) -> Column:
    """Return one detector's findings, with offsets from a running sum of match and gap lengths."""

    def locate_matches(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]
        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )

        def build_finding(end: Column, index: Column) -> Column:
            finding = F.struct(
                F.lit(detector.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_context(gaps[index], gaps[index + 1], detector).alias("score"),
            )
            return F.when(detector.confirm(matches[index]), finding)

        return F.transform(let(strides, running_sums), build_finding)

    segments = F.struct(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("matches"),
        F.split(text, detector.pattern).alias("gaps"),
    )
    threshold = 0.0 if detector.certain else min_score
    return F.filter(
        let(segments, locate_matches), lambda finding: finding["score"] >= threshold
    )


def _score_context(before: Column, after: Column, detector: Detector) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.lower(
        F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    delta = CONTEXT_BONUS * contains_any(
        detector.context
    ) - CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(
        F.greatest(F.least(detector.prior + delta, F.lit(1.0)), F.lit(0.0)), 2
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans."""
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")
