"""Text tests on names and free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def has_text(x) -> Column:
    """True when the value holds at least one non-white-space character."""
    return F.coalesce(_c(x).rlike(r"(?U)\S"), F.lit(False))


def empty_to_null(x) -> Column:
    """'' becomes NULL; white space alone is kept."""
    c = _c(x)
    return F.when(c != "", c)


def full_name(first="first_name", last="last_name") -> Column:
    return F.concat(_c(first), F.lit(" "), _c(last))


def contains_ci(haystack: Column, term: str) -> Column:
    """Case-insensitive literal substring test (no wildcards)."""
    return F.lower(haystack).contains(F.lower(F.lit(term)))


def fold_case(x) -> Column:
    """Unicode case folding: upper then lower maps e.g. 'ß' to 'ss'.  A
    dotless 'ı' folds to itself, so it sits out the detour over 'I'."""
    aside = F.translate(_c(x), "ı", "\ue000")
    return F.lower(F.translate(F.upper(aside), "\ue000", "ı"))


def squash_spaces(x) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    c = F.regexp_replace(_c(x), r"(?U)\s+", " ")
    return F.regexp_replace(c, r"^ | $", "")


def name_key(first="first_name", last="last_name") -> Column:
    """Key under which two spellings of one child's name compare equal."""
    return fold_case(squash_spaces(full_name(first, last)))
