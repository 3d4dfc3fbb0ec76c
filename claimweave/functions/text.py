"""Column expressions for cleaning identifiers, codes, ZIPs and names.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the raw feeds, compared after trim + upper.
BLANK_VALUES = ("", "-", "UNKNOWN")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """Trimmed text, or NULL for null, empty, '-' and 'UNKNOWN' (any case)."""
    trimmed = F.trim(_c(col))
    return F.when(F.upper(trimmed).isin(*BLANK_VALUES), F.lit(None)).otherwise(trimmed)


def clean_code(col) -> Column:
    """Trimmed, upper-cased code with blanks as NULL."""
    return F.upper(blank_to_null(col))


def is_blank(col) -> Column:
    return blank_to_null(col).isNull()


def empty_to_null(col) -> Column:
    """Trimmed text, or NULL when null or empty after trimming."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def collapse_spaces(col) -> Column:
    """Trim and collapse inner white space to single spaces."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def diagnosis_tokens(text, single: bool = False) -> Column:
    """Sorted distinct diagnosis tokens: trimmed, upper-cased, dots removed.

    ``text`` is a pipe-wrapped list (or one code with ``single``).  Cleaning
    runs on the whole string and the split uses plain array functions, so the
    expression stays inside whole-stage code generation (no per-token lambda).
    """
    s = F.upper(F.trim(_c(text)))
    empty = F.array().cast("array<string>")
    if single:
        code = F.regexp_replace(s, r"\.", "")
        return F.when(code.isNull() | (code == ""), empty).otherwise(F.array(code))
    s = F.regexp_replace(F.regexp_replace(s, r" *\| *", "|"), r"\.", "")
    tokens = F.array_remove(F.split(s, r"\|"), "")
    return F.coalesce(F.sort_array(F.array_distinct(tokens)), empty)


def zip5(col) -> Column:
    """Five-digit ZIP: the trimmed text before any '-', 1 to 5 digits, left-padded.

    '2115' and '02115-1234' give '02115'; '-', empty, null and letters give NULL.
    """
    head = F.trim(F.substring_index(F.trim(_c(col)), "-", 1))
    return F.when(head.rlike(r"^[0-9]{1,5}$"), F.lpad(head, 5, "0"))


# Accent folding table, generated by rule from the Unicode decompositions of
# the Latin-1 Supplement and Latin Extended-A/B letters: each letter whose
# canonical decomposition starts with an ASCII letter maps to that letter.
def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Legal-form tokens dropped from organisation names.
LEGAL_SUFFIXES = ("LLC", "INC", "CORP", "PC", "CO", "LTD")
# Unit designators dropped together with the token that follows them.
UNIT_WORDS = ("SUITE", "STE", "UNIT", "FLOOR")
# Abbreviation expansions applied token by token.
ABBREVIATIONS = {
    "CTR": "CENTER", "MED": "MEDICAL", "HOSP": "HOSPITAL", "SVC": "SERVICES",
    "SVCS": "SERVICES", "SYS": "SYSTEM", "SPEC": "SPECIALTY", "PHARM": "PHARMACY",
    "LAB": "LABORATORIES", "LABS": "LABORATORIES", "FAM": "FAMILY", "ST": "STREET",
    "AVE": "AVENUE", "BLVD": "BOULEVARD", "RD": "ROAD", "LN": "LANE", "DR": "DRIVE",
    "PKWY": "PARKWAY",
}


def normalize_text(col) -> Column:
    """Matching form of a name or address.

    Strip accents, upper-case, '&' to ' AND ', drop apostrophes, turn other
    punctuation into spaces, drop legal suffixes, drop unit words with the
    token after them, expand abbreviations and join with single spaces.
    NULL gives ''.
    """
    text = F.translate(F.coalesce(_c(col), F.lit("")), ACCENTED, UNACCENTED)
    text = F.regexp_replace(text, r"\p{M}+", "")  # accents that stand as characters of their own
    text = F.upper(text)
    text = F.regexp_replace(text, "&", " AND ")
    text = F.regexp_replace(text, "['’`]", "")
    text = F.regexp_replace(text, "[^A-Z0-9]", " ")
    tokens = F.filter(F.split(F.trim(text), " +"), lambda t: t != "")
    tokens = F.filter(tokens, lambda t: ~t.isin(*LEGAL_SUFFIXES))
    units = F.array(*[F.lit(u) for u in UNIT_WORDS])
    tokens = F.filter(
        tokens,
        lambda t, i: ~t.isin(*UNIT_WORDS)
        & ~((i > 0) & F.array_contains(units, F.get(tokens, i - 1))))
    expand = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    tokens = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(expand, t), t))
    return F.array_join(tokens, " ")


def person_name(first, last) -> Column:
    """'last, first' with each part trimmed and inner spaces collapsed."""
    return F.concat_ws(", ", collapse_spaces(last), collapse_spaces(first))
