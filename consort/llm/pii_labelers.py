"""PII candidate detectors and labeling functions, built from native Spark expressions.

All patterns run in linear time and constant stack space: repeated groups are possessive, and a
match cannot start inside a run that an earlier attempt has already scanned.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from consort.llm.columns import regex_union

# Gazetteers: common given names, family names, titles and street suffixes.
_GIVEN_NAMES = """
    Ahmed Alice Andrew Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elizabeth
    Emily Emma Fatima François George Hans James Jane Jean Jennifer Jessica John José Joseph Juan
    Julia Jürgen Karen Klaus Laura Linda Lisa Luis Maria María Marie Mary Matthew Michael Mohammed
    Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei William
""".split()
_FAMILY_NAMES = """
    Anderson Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González
    Jackson Johnson Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Moore Müller Nguyen
    Patel Rodríguez Schmidt Schneider Singh Smith Taylor Thompson Wang Weber Williams Wilson Zhang
""".split()
_TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
_STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square Street Way".split()
)

# Capitalised words that start a sentence before a name, and words found in non-person names.
_SENTENCE_STARTERS = "And Ask But By Call Contact Dear For From Hello Hi In Meet Thanks The To With".split()
_INSTITUTION_WORDS = """
    Bank City College Commons Company Corporation Foundation General Group Inc Institute License Ltd
    National New Public School States United University
""".split()

# Context words indicating that the following number or code is not a personal identifier.
_NON_PII_CUES = """
    build checksum commit digest hash invoice isbn md5 order release serial sha sha1 sha256 sku
    tracking version
""".split()

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_SPELLED_AT = r" ?[\[(](?i:at)[\])] ?"
_SPELLED_DOT = r" ?[\[(](?i:dot)[\])] ?"

CONTEXT_CHARS = 40


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _vote_if_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(_matches(pattern)(value), True)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_iban_check(value: Column) -> Column:
    def step(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), step) == 1


class Detector(NamedTuple):
    """A regex that finds candidate PII spans, plus the rules used to label them.

    Attributes:
        kind: PII type assigned to the spans.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: Key of the ``PREREQUISITES`` check that must pass for the pattern to match.
        cues: Regex for context words that typically precede this type of value.
        is_valid: Strict format or checksum validation; returns null if inconclusive.
        known: Regex for gazetteer entries that indicate PII.
        known_other: Regex for gazetteer entries that indicate non-PII.
        is_base: Whether every valid candidate is PII, regardless of the model's prediction.
        is_plausible: Filter that a match must pass to become a candidate.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    known: str | None = None
    known_other: str | None = None
    is_base: bool = False
    is_plausible: Callable[[Column], Column] | None = None


# Cheap prefilters that let most texts skip most of the patterns.
PREREQUISITES: dict[str, Callable[[Column], Column]] = {
    "at_sign": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("[") | text.contains("("),
    "colon": lambda text: text.contains(":"),
    "digit": lambda text: text.rlike("[0-9]"),
    "space": lambda text: text.contains(" "),
}

_EMAIL = Detector(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    needs="at_sign",
    cues="contact|e-?mail|mail|mailto|reach|write",
    is_valid=lambda value: lit(True),
    known=r"(?i)\W(?:com|de|edu|es|fr|gov|io|net|org|uk)\z",
    is_base=True,
)
_IP = Detector(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    needs="digit",
    cues="address|client|host|ip|ipv6|login|server",
    is_valid=_matches(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    is_base=True,
)
_CARD = Detector(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    needs="digit",
    cues="amex|card|carte|credit|debit|kreditkarte|mastercard|tarjeta|visa",
    is_valid=_passes_luhn,
    known=r"\A(?:3[47]|4|5[1-5]|6011|65)",
    is_base=True,
    is_plausible=_digit_count_between(12, 19),
)
_PHONE = Detector(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    needs="digit",
    cues="call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone|whatsapp",
    is_valid=_digit_count_between(9, 15),
    known=r"\A\+(?:1|33|34|44|49|52|61|81|86|91)\D",
    is_base=True,
    is_plausible=_digit_count_between(7, 15),
)

DETECTORS = [
    _EMAIL,
    _IP,
    _CARD,
    _PHONE,
    _EMAIL._replace(
        pattern=rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_SPELLED_AT}[A-Za-z0-9-]++"
        rf"(?:(?:\.|{_SPELLED_DOT})[A-Za-z0-9-]++)++",
        needs="bracket",
        is_base=False,
    ),
    _IP._replace(
        pattern=r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        needs="colon",
        is_valid=_matches(r"(?:\w+:){7}\w+|\w{4}(?::\w+)*::\w+(?::\w+)*"),
        is_base=False,
        is_plausible=lambda value: value.rlike(r"::|(?::\w+){7}"),
    ),
    # The next two also find numbers that the base patterns merge with adjacent numbers.
    _CARD._replace(
        pattern=r"(?<![\w.])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        is_base=False,
    ),
    _PHONE._replace(
        pattern=r"(?<![\w.+-])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ /-][0-9]{2,8}+){1,4}+|[0-9]{10,11}+)(?![\w-])",
        is_valid=_vote_if_matches(r"\+.*|\(.*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"),
        is_base=False,
    ),
    Detector(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="digit",
        cues="social security|ssn|taxpayer",
        is_valid=_matches(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    Detector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="digit",
        cues="account|bank|compte|cuenta|iban|konto",
        is_valid=_passes_iban_check,
        known=r"\A(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    Detector(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        needs="digit",
        cues="apikey|auth|bearer|credential|key|passwd|password|secret|token",
        known=r"\A(?:AIza|AKIA|gh[opsu]_|glpat-|[ps]k[-_]|xox[abps]-)",
        is_plausible=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    ),
    Detector(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        needs="digit",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
    ),
    Detector(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED_WORD}){{1,3}} {regex_union(_STREET_SUFFIXES)}(?!\p{{L}})",
        needs="digit",
        cues="address|deliver|home|lives?|resides?|ship",
        is_valid=lambda value: lit(True),
    ),
    Detector(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?=\p{{Ll}}++ \p{{Lu}}\p{{Ll}})"
        rf"\p{{Ll}}++(?<!(?<!\p{{L}}){regex_union(_SENTENCE_STARTERS + _TITLES)})(?: {_CAPITALISED_WORD}){{1,2}}+",
        needs="space",
        cues=regex_union(
            [*_TITLES, "author", "dear", "name", "patient", "regards", "signed"]
        ),
        known=rf"\A{regex_union(_GIVEN_NAMES)} | {regex_union(_FAMILY_NAMES)}\z",
        known_other=rf"\b{regex_union(_INSTITUTION_WORDS + _STREET_SUFFIXES)}\b",
    ),
]

KINDS = list(dict.fromkeys(detector.kind for detector in DETECTORS))
LABELERS = ["format", "boundary", "gazetteer", "context"]
SHAPES = ["is_long", "is_quoted", "is_assigned", "ends_clause"]


def apply_detector_rule(
    candidate: Column, rule: Callable[[Detector], Column | None]
) -> Column:
    """Evaluate ``rule`` for the candidate's detector; null if the rule returns ``None``."""
    cases = when(lit(False), lit(None).cast("boolean"))
    for index, detector in enumerate(DETECTORS):
        if (result := rule(detector)) is not None:
            cases = cases.when(candidate["detector"] == index, result)
    return cases


def votes(candidate: Column) -> Column:
    """Return one vote per entry in ``LABELERS``: 1 for PII, -1 for non-PII and 0 to abstain.

    Args:
        candidate: Struct with the ``detector`` index, the matched ``value``, and the text
            ``before`` and ``after`` it.
    """
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+\w+){{0,2}}\W*\z")

    def match_gazetteer(detector: Detector) -> Column | None:
        entries = [(detector.known_other, False), (detector.known, True)]
        cases = [
            when(value.rlike(pattern), vote) for pattern, vote in entries if pattern
        ]
        return coalesce(*cases) if cases else None

    has_pii_cue = apply_detector_rule(candidate, lambda d: is_preceded_by(d.cues))
    raw_votes = array(
        apply_detector_rule(candidate, lambda d: d.is_valid and d.is_valid(value)),
        when(
            before.rlike(r"(?:\w|[0-9]\.)\z") | after.rlike(r"\A(?:\w|\.[0-9])"), False
        ),
        apply_detector_rule(candidate, match_gazetteer),
        when(has_pii_cue, True).when(is_preceded_by(regex_union(_NON_PII_CUES)), False),
    )
    return transform(raw_votes, lambda vote: coalesce(2 * vote.cast("int") - 1, lit(0)))


def shapes(candidate: Column) -> Column:
    """Return the 0/1 ``SHAPES`` features for the final classifier. No labeler uses them."""
    before = candidate["before"]
    after = candidate["after"]
    features = array(
        length(candidate["value"]) >= 24,
        before.rlike(r"[\"']\z") & after.rlike(r"\A[\"']"),
        before.rlike(r"[:=]\W*\z"),
        after.rlike(r"\A(?:[.,;\n]|\z)"),
    )
    return features.cast("array<int>")
