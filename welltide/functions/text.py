"""Text cleanup rules for ids, names and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of free text: blank, tab, line feed,
# carriage return, vertical tab and form feed.
_EDGE_WHITESPACE = " \t\n\r\x0b\x0c"

# Flag spellings that mean "true" in the feeds (compared trimmed, lower case).
TRUE_SPELLINGS = ["true", "1", "yes", "y"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim white space at both ends; an empty result becomes null."""
    trimmed = F.trim(_col(c), F.lit(_EDGE_WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


def normalize_chem_name(c) -> Column:
    """Comparable form of a chemical product name.

    Upper case; each run of white space, '-' or '/' becomes one blank; any
    other character outside A-Z and 0-9 is deleted (underscore and dashes
    other than '-' included); blanks squeezed and trimmed; empty becomes null.
    """
    s = F.upper(_col(c))
    s = F.regexp_replace(s, r"(?U)[\s/-]+", " ")
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", "")
    s = F.regexp_replace(s, r" {2,}", " ")
    s = F.trim(s)
    return F.nullif(s, F.lit(""))


def fallback_key(normalized: Column) -> Column:
    """Key used for a chemical the name map does not list."""
    return F.replace(normalized, F.lit(" "), F.lit("_"))


def is_truthy(c) -> Column:
    """True for true/1/yes/y in any case and with blanks around; else false."""
    v = F.lower(clean_text(c))
    return F.coalesce(v.isin(TRUE_SPELLINGS), F.lit(False))


def clean_lift_type(c) -> Column:
    """Lift type trimmed, upper case, runs of blanks as '_' ('rod pump' -> ROD_PUMP)."""
    return F.regexp_replace(F.upper(clean_text(c)), r"\s+", "_")
