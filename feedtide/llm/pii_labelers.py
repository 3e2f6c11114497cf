"""Regex patterns that generate candidate PII spans, and labeling functions that vote on them.

A labeling function is a column expression over a candidate's ``kind``, ``match`` and
``before``/``after`` context. It evaluates to 1 for PII, -1 for non-PII and 0 to abstain.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class CandidatePattern(NamedTuple):
    """A regex ``pattern`` for one ``kind`` of PII, applied only to texts that match ``trigger``."""

    kind: str
    is_base: bool
    trigger: str
    pattern: str


PII_KINDS = ("email", "ip", "card", "phone", "national_id", "address", "name")

# Titles and salutations that precede a name.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Hello|Hi|Herr|Frau|Madame|Monsieur|Señor|Señora"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

# Quantifiers are possessive and matches are anchored to the start of a run, so matching takes
# linear time and avoids recursion on any input.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        True,
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern(
        "ip", True, "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    ),
    CandidatePattern("card", True, "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    CandidatePattern("phone", True, "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidatePattern(
        "email",
        False,
        r"[\[(]at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidatePattern(
        "phone",
        False,
        "[0-9]",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    CandidatePattern("national_id", False, "[0-9]", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    CandidatePattern(
        "address",
        False,
        "[0-9]",
        rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    ),
    CandidatePattern(
        "name",
        False,
        r"\p{Lu}",
        rf"(?=\p{{Lu}})(?!(?:{_TITLES}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
    ),
)

# Gazetteers: common given names and surnames, words in non-person entity names, street types,
# top-level domains and the prefixes of the major card networks.
GIVEN_NAMES = """
    adam ahmed alice ana andrew anna antonio barbara carlos carmen charles claire daniel david
    elizabeth emily emma fatima george hans james jane jean jennifer jessica john jose joseph juan
    julia karen klaus laura linda lisa luis maria marie mary matthew michael mohammed nancy olivia
    patricia paul peter pierre richard robert sarah sophie stefan susan thomas wei william
""".split()
SURNAMES = """
    anderson bernard brown chen davis dubois fernandez fischer garcia gonzalez jackson johnson jones
    khan kim lopez martin martinez meyer miller moore müller nguyen patel perez rodriguez sanchez
    schmidt schneider singh smith taylor thompson wang weber williams wilson
""".split()
NON_PERSON_WORDS = """
    association bank city college company corporation county department foundation general hospital
    hotel institute licence license museum national public school university version
""".split()
STREET_TYPES = """
    ave avenue blvd boulevard court drive lane place rd road square street terrace way
""".split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io uk de fr es it nl ch ca au".split()
CARD_PREFIXES = r"\A(?:4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)"

# Keywords that precede each kind of PII, and keywords that precede non-PII numbers or names.
CONTEXT_CUES = {
    "email": "e-?mail|mailto|contact|write to|reach",
    "ip": "ip|host|client|logged in from",
    "card": "card|visa|mastercard|amex|payment",
    "phone": "phone|tel|telephone|mobile|cell|fax|call",
    "national_id": "ssn|social security|tax id",
    "address": "address|lives? at|living at|ship to|deliver to",
    "name": f"{_TITLES}|name is|named|signed|regards|sincerely|patient",
}
NEGATIVE_CONTEXT_CUES = (
    "version|release|build|isbn|order|invoice|serial|part|sku|model|licensed?|copyright"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def is_valid_base_match() -> Column:
    """Check whether a base pattern match passes the validation rule for its kind."""
    kind = F.col("kind")
    n_digits = F.length(_digits())
    return (
        F.when(kind == "ip", F.col("match").rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z"))
        .when(kind == "phone", n_digits.between(9, 15))
        .when((kind == "card") & n_digits.between(13, 19), _passes_luhn())
        .otherwise(kind == "email")
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeling function's vote expression, keyed by name."""
    has_cue = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _is_preceded_by(cue))
            for kind, cue in CONTEXT_CUES.items()
        )
    )
    starts_mid_token = F.col("before").rlike(r"[\p{L}\p{N}]-?\z")
    ends_mid_token = F.col("after").rlike(r"\A-?[\p{L}\p{N}]")
    return {
        "by_format": _vote_by_format(),
        "by_gazetteer": _vote_by_gazetteer(),
        "by_surname": _vote((F.col("kind") == "name") & _last_word().isin(SURNAMES)),
        "by_cue": _vote(has_cue, against=_is_preceded_by(NEGATIVE_CONTEXT_CUES)),
        "by_boundary": _vote(F.lit(False), against=starts_mid_token | ends_mid_token),
    }


def candidate_features() -> dict[str, Column]:
    """Return the binary features the classifier uses in addition to the votes."""
    features = {
        "follows_colon": F.col("before").rlike(r"[:=] ?\z"),
        "opens_sentence": F.col("before").rlike(r"(?:\A|\n|[.!?] )\z"),
        "ends_clause": F.col("after").rlike(r"\A(?:[\n.,;]|\z)"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _vote_by_format() -> Column:
    """Vote on format validity, using checksums and North American phone and SSN numbering rules."""
    kind = F.col("kind")
    is_valid = (
        F.when(F.col("from_base"), is_valid_base_match())
        .when(kind == "email", True)
        .when(kind == "phone", _digits().rlike(r"\A[2-9][0-9]{2}[2-9]"))
        .when(
            kind == "national_id", ~F.col("match").rlike(r"\A(?:000|666|9)|-00-|-0000")
        )
    )
    return _vote(is_valid, against=~is_valid)


def _vote_by_gazetteer() -> Column:
    kind = F.col("kind")
    words = F.split(F.lower("match"), " ")
    in_gazetteer = (
        F.when(kind == "email", _last_word().isin(TOP_LEVEL_DOMAINS))
        .when(
            kind == "card",
            F.col("match").rlike(CARD_PREFIXES) & (F.length("match") >= 13),
        )
        .when(kind == "address", F.arrays_overlap(words, F.lit(STREET_TYPES)))
        .when(kind != "name", None)
        .when(F.arrays_overlap(words, F.lit(NON_PERSON_WORDS + STREET_TYPES)), False)
        .when(F.arrays_overlap(words, F.lit(GIVEN_NAMES)), True)
    )
    return _vote(in_gazetteer, against=~in_gazetteer)


def _vote(in_favour: Column, against: Column | None = None) -> Column:
    vote = F.when(in_favour, 1)
    return (vote if against is None else vote.when(against, -1)).otherwise(0)


def _is_preceded_by(cues: str) -> Column:
    """Check whether one of ``cues`` precedes the match, with up to two filler words in between."""
    filler = r"(?:\W+(?:me|us|at|on|is|no|number)){0,2}"
    return F.col("before").rlike(rf"(?iU)\b(?:{cues}){filler}\W+\z")


def _digits() -> Column:
    return F.regexp_replace("match", "[^0-9]", "")


def _last_word() -> Column:
    return F.element_at(F.split(F.lower("match"), r"[^\p{L}]"), -1)


def _passes_luhn() -> Column:
    """Check whether the digits in the match pass the Luhn checksum."""
    reversed_digits = F.regexp_extract_all(F.reverse("match"), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )
