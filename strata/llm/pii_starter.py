"""Training sentences for a site that has no annotated personal data of its own yet."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import let, make_struct
from strata.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    luhn_remainder,
)

# In a template, these placeholders stand for a random character, and ! for the Luhn check digit.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "%": "0123456789abcdef",
}

# Templates that are PII unless the preceding context indicates otherwise. A mistyped card number
# fails the Luhn check but is still sensitive.
_PII_TEMPLATES = {
    "email": (
        "?????@??????.com",
        "???.????##@????#.???????.org",
        "?????? [at] ????? [dot] net",
    ),
    "ip": ("1##.##.1##.#", "##.2#.##.1##", "21#.1##.1##.22#", "2001:%%%:%%%%::%%%%:%%"),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "################",
    ),
    "national_id": ("###-##-####",),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## ########",
        "0# ## ## ## ##",
    ),
}
# Templates that are PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "ip": ("#.#.#.#", "#.##.#.#"),
    "card": ("3#############!", "4###########!"),
    "national_id": ("#########", "### ## ####"),
    "phone": ("##########", "###-####", "### ### ####"),
}
# Dates, amounts, identifiers and file names, which are never PII.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "19##-20##",
    "#.###.###",
    "# ### ###",
    "#######",
    "########",
    "$#####.##",
    "0.############",
    "978-#-###-#####-#",
    "1############",
    "########################",
    "3##.4##.###.###",
    "%%%%a#########f%%%%%%",
    "??-########?",
    "????@2x.png",
    "?????@#.#.#",
    "????@??????",
)
_NEUTRAL_PREFIXES = (
    "",
    "see",
    "it was",
    "and then",
    "we noted that",
    "here it is:",
    "und die",
    "de la",
)
_CONNECTORS = (" ", " ", ": ", " is ", " no. ")
_SUFFIXES = (
    "",
    ".",
    ", thanks",
    " and so on",
    "\nNext line",
    "!!",
    ") or else",
    " for now.",
)


def generate_synthetic_sentences(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` deterministic sentences, each a ``text`` with its ground-truth ``spans``.

    Each contains one random PII or hard-negative value after a context keyword or neutral prefix.
    """
    # Each case is (template, possible prefixes, PII kind or None).
    cases = [
        (template, _NEUTRAL_PREFIXES + NON_PII_KEYWORDS, None)
        for template in _NON_PII_TEMPLATES
    ]
    for kind, templates in _PII_TEMPLATES.items():
        for template in templates:
            cases += [
                (template, CONTEXT_KEYWORDS[kind], kind),
                (template, _NEUTRAL_PREFIXES, kind),
            ]
            is_unambiguous = (
                kind == "email" or template.startswith("+") or template.endswith("!")
            )
            cases.append((template, NON_PII_KEYWORDS, kind if is_unambiguous else None))
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        for template in templates:
            cases += [
                (template, CONTEXT_KEYWORDS[kind], kind),
                (template, _NEUTRAL_PREFIXES + NON_PII_KEYWORDS, None),
            ]

    templates, prefix_lists, kinds = zip(*cases)
    case_index = (F.col("id") % len(cases)).cast("int")
    prefixes = F.split(
        F.lit(["|".join(options) for options in prefix_lists])[case_index], r"\|"
    )
    connector = _choose_by_hash(F.lit(list(_CONNECTORS)), "joint")
    parts = spark.range(count).select(
        F.lit(list(kinds))[case_index].alias("kind"),
        F.concat(_choose_by_hash(prefixes, "opening"), connector).alias("opening"),
        _fill_template(F.lit(list(templates))[case_index]).alias("value"),
        _choose_by_hash(F.lit(list(_SUFFIXES)), "ending").alias("ending"),
    )
    start = F.length("opening")
    span = make_struct(kind=F.col("kind"), start=start, end=start + F.length("value"))
    return parts.select(
        F.concat("opening", "value", "ending").alias("text"),
        F.filter(F.array(span), lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _choose_by_hash(options: Column, salt: Column | str) -> Column:
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder,
                _choose_by_hash(F.split(F.lit(alphabet), ""), index),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return F.coalesce(*replacements, char)

    def fill_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_remainder(F.concat(extract_digits(value), F.lit("0")))
        ) % 10
        return F.replace(value, F.lit("!"), check_digit.cast("string"))

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )
