"""What personal data looks like: strict formats, loose candidate generators, and their features."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.arrays import let, make_struct, total
from strata.llm.spans import as_span, find_matches, find_valid_spans

# Anchor to the start of a run of local-part characters or the end of the previous match. The anchor
# and possessive quantifier do not change the matches, but keep the search linear on very long runs.
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r"(?:@|\x20?[(\[]at[)\]]\x20?)"
_DOT = r"(?:\.|\x20?[(\[]dot[)\]]\x20?)"

STRICT_PATTERNS = {
    "email": _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Deliberately permissive: several patterns may match the same digits, and the model disambiguates.
CANDIDATE_PATTERNS = {
    "email": f"{_EMAIL_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)*+",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\p{XDigit}{4}(?:::?\p{XDigit}{1,4}){2,7}",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[\x20.-][0-9]{4,6}){2,3}",
    "national_id": r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}",
    "phone": r"[+(0-9](?:[\x20.()-]{0,2}[0-9]){6,15}",
}

# Keywords that typically precede each kind of PII, and those that precede other numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "client", "host", "visitor", "login from"),
    "card": (
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "karte",
        "carte",
        "tarjeta",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "part",
    "sku",
    "isbn",
    "version",
    "release",
    "build",
    "section",
    "total",
    "population",
    "timestamp",
    "install",
)

_CONTEXT_CHARS = 32
_DATE = r"^(?:(?:19|20)\d\d(?:-\d\d-\d\d|-(?:19|20)\d\d$)|\d\d?[.-]\d\d?[.-](?:19|20)\d\d\b)"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a well-formed card number."""

    def weight_digit(character: Column, index: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        total(
            F.transform(
                F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
            )
        )
        % 10
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: F.length(d).between(16, 19) & (luhn_remainder(d) == 0),
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


def _search_by_kind(
    text: Column, search: Callable[[Column, str], Column], kinds: Iterable[str]
) -> Column:
    """Run ``search`` for each kind and concatenate the results.

    Emails require an at sign (literal or spelled out) and the other kinds require a digit. Texts
    that fail this pre-check are searched as empty strings to skip the expensive patterns.
    """
    has_at = text.contains("@") | text.contains("at]") | text.contains("at)")
    texts = make_struct(
        email=F.when(has_at, text).otherwise(""),
        number=F.when(text.rlike("[0-9]"), text).otherwise(""),
    )

    def search_all(texts: Column) -> Column:
        return F.concat(
            *(search(texts[k if k == "email" else "number"], k) for k in kinds)
        )

    return let(texts, search_all)


def strict_spans(text: Column) -> Column:
    """Return the spans of well-formed addresses and numbers, ordered by kind and start offset."""
    validators = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}

    def search(text: Column, kind: str) -> Column:
        return find_valid_spans(text, kind, STRICT_PATTERNS[kind], validators.get(kind))

    return _search_by_kind(text, search, STRICT_PATTERNS)


def find_candidates(text: Column) -> Column:
    """Return every candidate ``span`` with its ``features`` as an array of doubles."""

    def build_candidate(match: Column) -> Column:
        features = (
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in _extract_features(match)
        )
        return make_struct(span=as_span(match), features=F.array(*features))

    matches = _search_by_kind(
        text,
        lambda text, kind: find_matches(text, kind, CANDIDATE_PATTERNS[kind]),
        CANDIDATE_PATTERNS,
    )
    return F.transform(matches, build_candidate)


def _extract_features(match: Column) -> list[Column]:
    kind, value = match["kind"], match["value"]
    left_context = F.lower(F.right(match["before"], F.lit(_CONTEXT_CHARS)))
    right_context = F.left(match["after"], F.lit(_CONTEXT_CHARS))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return left_context.rlike(rf"\b(?:{'|'.join(keywords)})\b")

    format_features = [
        *(kind == name for name in CANDIDATE_PATTERNS),
        F.length(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit("[A-Za-z0-9]+")),
        F.regexp_instr(value, F.lit("[^0-9]")),
        value.rlike("^[+(0]"),
        value.rlike(_DATE),
        value.rlike(r"(?:\.|dot\W+)[A-Za-z]{2,}$"),
        value.rlike(r"\.(?:png|jpe?g|gif|svg|js|css)$"),
        F.when(kind == "card", luhn_remainder(extract_digits(value)) == 0),
        F.when(kind == "ip", value.contains(":") | _is_ip(value)),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        # Whether the span is a substring of a longer word or number.
        left_context.rlike(r"(?:[\p{L}\p{N}_]|\p{N}[.,:-])\z")
        | right_context.rlike(r"^(?:[\p{L}\p{N}_]|[.,:-]\p{N})"),
        left_context.rlike(r"[$€£#]\x20?\z"),
    ]
    return format_features + context_features
