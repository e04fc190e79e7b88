"""Synthetic labelled sentences for training the PII detector when no labelled data is available.

Every value is generated from a template by hashing, so none comes from a real person.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
)

from linemill.llm.expressions import nested_literal
from linemill.llm.pii_candidates import extract_digits, luhn_remainder

# In a template, each of these placeholders is replaced by one character from its alphabet, and a
# trailing `!` by the Luhn check digit.
ALPHABETS = {
    "#": string.digits,
    "~": "23456789",
    "%": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
NEUTRAL_PREFIXES = ("", "", "", "", ", ", ": ")
NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "ref: ",
    "serial ",
    "tracking number ",
    "part ",
    "SKU=",
)
CARD_TEMPLATES = (
    "4##############!",
    "5### #### #### ###!",
    "4###-####-####-###!",
    "37## ###### ####!",
)
PHONE_TEMPLATES = (
    "(~##) ~##-####",
    "~##-~##-####",
    "~##.~##.####",
    "0~# #### ####",
    "0~ ## ## ## ##",
)
API_KEY_TEMPLATES = (
    "AKIA" + "^" * 16,
    "ghp_#" + "*" * 35,
    "sk-#" + "*" * 31,
    "xoxb-####-" + "*" * 20,
)
DIGEST_TEMPLATES = ("%" * 38 + "a#", "%" * 30 + "#e", "%" * 16 + "#c")
CODE_TEMPLATES = (*DIGEST_TEMPLATES, "#?" + "*" * 22, "???#??##", "#" + "^" * 39)

# Each spec is (PII kind or None for negative examples, value templates, prefixes).
EXAMPLE_SPECS = (
    (
        "email",
        ("?????.##@????.example", "???@????#.example.org"),
        ("mail ", *NEUTRAL_PREFIXES),
    ),
    (
        "email",
        ("????? [at] ???? [dot] example", "???.????(at)????.example"),
        ("mail ", *NEUTRAL_PREFIXES),
    ),
    ("ip", ("1##.~#.1##.~", "~#.1##.#.1##"), ("from ", "IP: ", *NEUTRAL_PREFIXES)),
    (
        "ip",
        ("2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%", "2001:db8::%%%%:%%"),
        ("host ", *NEUTRAL_PREFIXES),
    ),
    ("card", CARD_TEMPLATES, ("card ", "Visa: ", *NEUTRAL_PREFIXES)),
    ("card", CARD_TEMPLATES[:1], ("################ ", "~#### ", "~#####, #### ")),
    (
        "phone",
        ("+1 (~##) 555-####", "+4# ~# #### ####", "+3#~########"),
        ("Tel. ", *NEUTRAL_PREFIXES),
    ),
    ("phone", PHONE_TEMPLATES, ("call ", "Phone: ", "fax ", *NEUTRAL_PREFIXES)),
    (
        "phone",
        ("~#########", "~## ### ###", "0~##/#######"),
        ("call me on ", "tel ", "mobile: "),
    ),
    (
        "national_id",
        ("~##-##-####", "1##-##-####", "0##-##-####"),
        ("SSN ", *NEUTRAL_PREFIXES),
    ),
    ("national_id", ("#########", "### ## ####"), ("SSN: ", "social security number ")),
    (
        "bank_account",
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14),
        ("IBAN ", *NEUTRAL_PREFIXES),
    ),
    ("secret", API_KEY_TEMPLATES, ("key: ", *NEUTRAL_PREFIXES)),
    (
        "secret",
        CODE_TEMPLATES,
        ('token = "', "password=", "API_KEY: ", "Bearer ", "secret '", "pwd is "),
    ),
    (None, (*PHONE_TEMPLATES[1:3], "###-##-####", "^^##" + "#" * 16), NON_PII_PREFIXES),
    (
        None,
        ("#########", "1#########", "~#########", "~## ### ###"),
        (*NON_PII_PREFIXES, *NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("#" * 16, "4" + "#" * 15, "#### #### #### ####", "#" * 22),
        (*NON_PII_PREFIXES, *NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("978-#-###-#####-#", "19##-20##", "20##-0~-1# 1#:3#:0#", "1#:2#:4#"),
        NEUTRAL_PREFIXES,
    ),
    (
        None,
        ("~#.#.~###.###", "+~.###", "+~# ###", "%%:%%:%%", "~#.######"),
        ("build ", *NEUTRAL_PREFIXES),
    ),
    (
        None,
        CODE_TEMPLATES,
        ("commit ", "sha256: ", "checksum=", "model ", *NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("?????-20##", "????/??/###", "???_v#_?????", "?????##"),
        ("page ", *NEUTRAL_PREFIXES),
    ),
)
SUFFIX_TEMPLATES = (
    " ????? ??",
    ". ???",
    ", ?? ????",
    "",
    '" ???',
    "!! ??",
    "\n????",
    " " + "#" * 16,
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Generate `text` with one value per row, and its ground-truth `spans` (`kind`, `start`, `end`)."""
    specs = nested_literal(
        [dict(zip(("kind", "values", "leads"), spec)) for spec in EXAMPLE_SPECS],
        "array<struct<kind: string, values: array<string>, leads: array<string>>>",
    )
    sampled_specs = spark.range(num_rows).withColumn(
        "recipe", _choose_by_hash(specs, "recipe")
    )
    prefix_template = concat(
        lit("???? ?? ????? "), _choose_by_hash(col("recipe.leads"), "lead")
    )
    sentence_parts = sampled_specs.select(
        "recipe.kind",
        _fill(prefix_template, "before").alias("before"),
        _fill(_choose_by_hash(col("recipe.values"), "pattern"), "value").alias("value"),
        _fill(_choose_by_hash(lit(list(SUFFIX_TEMPLATES)), "ending"), "after").alias(
            "after"
        ),
    )
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("value")), lit("0")))
    ) % 10
    value = replace("value", lit("!"), check_digit.cast("string"))
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return sentence_parts.select(
        concat("before", value, "after").alias("text"),
        F.filter(array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
    )


def _choose_by_hash(choices: Column, salt: str) -> Column:
    return choices[pmod(F.hash("id", lit(salt)), size(choices))]


def _fill(template: Column, salt: str) -> Column:
    alphabets = nested_literal(ALPHABETS, "map<string, string>")

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = try_element_at(alphabets, char)
        index = pmod(F.hash("id", lit(salt), position), length(alphabet))
        return coalesce(substring(alphabet, index + 1, lit(1)), char)

    return array_join(transform(split(template, ""), fill_placeholder), "")
