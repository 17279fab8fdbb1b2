"""Text normalisation and sort keys for dotted version numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# The cheap ASCII lookahead runs first, so most characters skip the Unicode class checks.
_IGNORED_CHARS_PATTERN = r"(?!\w)[ [^|\p{L}\p{N}\p{IsWhite_Space}]]"
_DOTTED_VERSION_PATTERN = r"\A[0-9]++(?:\.[0-9]++)*+\z"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase a label and remove spaces and punctuation so that spelling variants match.

    Preserves Unicode letters and digits, ``_``, the list separator ``|`` and whitespace other
    than U+0020.
    """
    return regexp_replace(lower(text), _IGNORED_CHARS_PATTERN, "")


def contains_ignoring_case(text: ColumnOrName, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword``, using a Unicode case-insensitive match."""
    return lower(text).contains(keyword.lower())


def version_sort_key(version: ColumnOrName) -> Column:
    """Build a sort key that orders versions numerically by component, so 1.10 follows 1.9.

    Returns null unless the version consists of numeric components separated by single dots.
    Components are compared by length and then lexicographically, so long numbers cannot overflow.
    """
    version = as_column(version)
    components = split(regexp_replace(version, r"(?<![0-9])0+", ""), r"\.")
    sort_key = transform(components, lambda digits: struct(length(digits), digits))
    return when(version.rlike(_DOTTED_VERSION_PATTERN), sort_key)
