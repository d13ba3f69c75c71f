"""Synthetic annotated sentences for bootstrapping a model until real labelled data is available.

All values are randomly generated. They cover the formats of each kind of PII and of similar-looking
non-PII values, with and without context keywords.
"""

from __future__ import annotations

import json
import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tickloom.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Each template wildcard expands to a random character from its set; ! is a Luhn check digit.
_WILDCARDS = {
    "#": string.digits,
    "^": "23456789",
    "%": "0123456789abcdef",
    "~": "aeioulmnrst",
}

# Formats that count as PII without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~ [at] ~~~~~ [dot] com",
        "~~.~~~(at)~~~~.org",
        "~~~~## at ~~~~ dot net",
    ],
    "ip": [
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%",
    ],
    "card": [
        "4##############!",
        "5###.####.####.###!",
        "4### #### #### ###!",
        "37## ###### ####!",
    ],
    "phone": [
        *("(^##) ###-####", "^##-###-####", "^##.###.####", "+1 (^##) ###-####"),
        *("+^# ### ### ####", "0^ ## ## ## ##", "0^# #### ####", "(0^##) ### ###"),
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "ES" + "#" * 22,
        "GB## ABCD #### #### #### ##",
    ],
}
# Formats that count as PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~ @ ~~~~.com"],
    "phone": ["^#########", "0^#########", "^## ### ###"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": ["19##-0^-1#", "1#.0^.19##", "^/1#/20##"],
}
# Negative examples: clock times, amounts, counters, coordinates, product numbers and prices.
_NON_PII_TEMPLATES = [
    *(
        "1#:3#:4#",
        "^:0#:2#",
        "$^########",
        "^## ### ### km",
        "^########## bytes",
        "17########",
    ),
    *(
        "17###########",
        "0.#########",
        "##.##########",
        "978##########",
        "978-#-###-#####-#",
    ),
    *("9###############", "1###-####-####-####", "AB##CDEF####", "~~~-###-###-####-~"),
    *("## @ ##.##", "~~#########~", "19## 19## 20##", "#.#.####.###.###", "add::face"),
    "^######## EUR",
]
_PREFIXES = [
    "",
    "Thanks. ",
    "as noted, the ",
    "Bitte: ",
    "voir ",
    "~~~~~ ~~~ ",
    "~~ ~~~~.\n",
]
_SEPARATORS = [" ", ": ", " is ", " no. ", " = "]
_SUFFIXES = ["", ".", ", thanks", " ~~~~ ~~", ".\n~~~~", " (~~~)"]


def generate_synthetic_examples(
    spark: SparkSession, size: int = 6_000, seed: int = 1
) -> DataFrame:
    """Generate `size` rows of synthetic `text` annotated with PII `spans`."""
    rng = Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(size)])
    parsed = from_json(lit(examples_json), f"array<struct<{ANNOTATED_SCHEMA}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def _generate_example(rng: Random) -> dict:
    templates = rng.choice(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, {None: _NON_PII_TEMPLATES}]
    )
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    keywords = rng.choice(
        [
            None,
            None,
            CONTEXT_KEYWORDS.get(kind),
            CONTEXT_KEYWORDS.get(kind),
            NON_PII_KEYWORDS,
        ]
    )
    if templates is _UNAMBIGUOUS_TEMPLATES:
        # Part and order numbers are also written in plain groups of digits.
        is_pii = keywords != NON_PII_KEYWORDS or not re.fullmatch("[#^.-]+", template)
    else:
        is_pii = kind is not None and keywords == CONTEXT_KEYWORDS[kind]
    keyword = (
        rng.choice(keywords.split(", ")) + rng.choice(_SEPARATORS) if keywords else ""
    )
    prefix = _fill_template(rng.choice(_PREFIXES), rng) + rng.choice(
        [keyword, keyword.capitalize()]
    )
    value = _fill_template(template, rng)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    text = prefix + value + _fill_template(rng.choice(_SUFFIXES), rng)
    return {"text": text, "spans": [span] if is_pii else []}


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
    )
    return value.replace("!", str(-luhn_sum % 10))
