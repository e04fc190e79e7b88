"""Generate candidate PII spans and extract the features used to score them.

All regex quantifiers are possessive or bounded, and no pattern is retried from inside a run of
characters where it already failed. Matching takes linear time and does not grow the stack,
regardless of how long a word or number is.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    flatten,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from linemill.llm.expressions import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "secret")
CONTEXT_CHARS = 32
MAX_FEATURE_VALUE = 63

# Context keywords that indicate each kind of PII, and those that indicate non-PII numbers and codes.
PII_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": r"\bip|host|address|client|server|from",
    "card": "card|visa|amex|karte|carte|tarjeta|paid",
    "phone": r"phone|\bt[eé]l|call|mobil|móvil|fax|cell|handy|llam",
    "national_id": r"ssn|social security|tax id|national id|\btin\b",
    "bank_account": "iban|account|konto|compte|cuenta|transfer",
    "secret": "pass|pwd|token|secret|key|bearer|kennwort|clave|contraseña",
}
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|version|build|serial|sku|part|ticket|\bref|commit|\bsha|md5|checksum"
    "|price|total|track|model|page|time"
)
UNIT_PATTERN = r"^ ?(?:[$€£]|(?:usd|eur|bytes|ms|km|kg|people|items|views)\b)"
# Well-known prefixes of common access key formats.
KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk[-_]|AIza)"
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a non-empty digit string modulo 10, which is 0 for a valid number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index % 2 == 1, doubled).otherwise(digit)

    terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return when(length(digits).between(13, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^(?>{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$")


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    Only texts that match the prefilter regex `needs` are searched. Matches that pass `is_certain`
    are *base* spans, which are treated as PII regardless of the model score.
    """

    kind: str
    needs: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"[\[(](?i:at)[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?=[0-9(+])(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?:0[1-9](?:[ .][0-9]{2}){4}"
        r"|(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?!\w)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)"
    ),
    CandidateGenerator(
        "bank_account",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|A[KS]IA",
        r"(?<![\w+/-])(?=A[KS]IA|[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the possibly overlapping spans from all generators. A null text yields no spans.

    Each span has `generator`, `kind`, `start`, `end` (code points, exclusive), `base`, its `value`,
    and the context `before` and `after` it.
    """
    prefilters = list(
        dict.fromkeys(generator.needs for generator in CANDIDATE_GENERATORS)
    )

    def generate_candidates(prefilter_matches: Column) -> Column:
        span_arrays = (
            when(
                prefilter_matches[prefilters.index(generator.needs)],
                _match_spans(text, index, generator),
            )
            for index, generator in enumerate(CANDIDATE_GENERATORS)
        )
        return flatten(F.filter(array(*span_arrays), lambda spans: spans.isNotNull()))

    return let(array(*map(text.rlike, prefilters)), generate_candidates)


def _match_spans(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return the spans that match a generator's pattern, or null if there are none.

    Spark does not expose match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                lit(generator_index).alias("generator"),
                lit(generator.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(matches[i]).alias("base"),
                matches[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(lengths, add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, generator.pattern)
        return when(
            size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )


def features(candidate: Column) -> Column:
    """Return format and context features as an integer array, capped at `MAX_FEATURE_VALUE`."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def is_preceded_by(keywords: str) -> Column:
        """Check whether a keyword appears in the last three words before the value."""
        return before.rlike(rf"(?iu)(?:{keywords})\S*+(?:\s++\S++){{0,2}}\s*+$")

    char_patterns = ("[0-9]", "[A-Z]", "[a-z]", " ", "-", r"\.", ":")
    format_patterns = (
        r"^\+",
        r"\(",
        "^0",
        "^[3-6]",
        "::",
        r"^\p{XDigit}++$",
        KEY_PREFIX_PATTERN,
    )
    keyword_checks = (
        when(candidate["kind"] == kind, is_preceded_by(keywords))
        for kind, keywords in PII_CONTEXT_PATTERNS.items()
    )
    feature_exprs = (
        *(
            candidate["generator"] == index
            for index in range(len(CANDIDATE_GENERATORS))
        ),
        candidate["base"],
        _is_card(value),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in char_patterns),
        *map(value.rlike, format_patterns),
        coalesce(*keyword_checks),
        is_preceded_by(NON_PII_CONTEXT_PATTERN),
        before.rlike("""[:=] ?["']?$"""),
        before.rlike("[0-9][ .,/-]?$"),
        after.rlike("^[ .,/-]?[0-9]"),
        after.rlike(f"(?i){UNIT_PATTERN}"),
    )
    feature_vector = array(*(expr.cast("int") for expr in feature_exprs))
    return transform(feature_vector, lambda x: least(x, lit(MAX_FEATURE_VALUE)))
