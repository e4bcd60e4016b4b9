"""Text expressions: Unicode-aware trimming, case folding and blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode spaces, tabs, line and
# paragraph separators, and the ASCII information separators.
_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGES = r"(?U)\A" + _SPACE + r"+|" + _SPACE + r"+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_(c), _EDGES, "")


def strip_or_empty(c) -> Column:
    """Trimmed text with NULL read as ''."""
    return F.coalesce(strip_ws(c), F.lit(""))


def is_blank(c) -> Column:
    """True when NULL or only white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def fold_case(c) -> Column:
    """Approximation of Unicode case folding: upper then lower ('ß' folds to 'ss').

    The optimizer rewrites lower(upper(x)) as lower(x), which would lose the
    expansion of 'ß'; the concatenation in between keeps both steps. 'ẞ' folds
    like 'ß', and a dotless 'ı' stays apart from 'i' behind a private character.
    """
    text = F.replace(F.replace(col_(c), F.lit("ẞ"), F.lit("ss")), F.lit("ı"), F.lit("\ue000"))
    return F.replace(F.lower(F.concat(F.upper(text), F.lit(""))), F.lit("\ue000"), F.lit("ı"))


def empty_as_null(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def or_default(c, default: str) -> Column:
    """NULL or '' replaced by a default."""
    return F.coalesce(empty_as_null(c), F.lit(default))


def null_as_empty(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def title_runs(c) -> Column:
    """Title-case every maximal run of letters, like Python's str.title().

    'rim-star 4x4' reads 'Rim-Star 4X4'. Text is split into letter and
    non-letter runs; each run is capitalised and the runs are joined back.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 0)
    return F.array_join(F.transform(runs, lambda r: F.concat(
        F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))), "")


def contains_ci(haystack, needle: str) -> Column:
    """Literal, case-insensitive substring test."""
    return F.lower(col_(haystack)).contains(needle.lower())


def like_escape(term: str) -> str:
    """A LIKE pattern for a term whose '%' and '_' stay wildcards and whose backslashes are literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def spelling_key(c) -> Column:
    """Text without any white space and case, equal for spellings of one product name; NULL reads ''."""
    return fold_case(F.regexp_replace(null_as_empty(c), r"(?U)" + _SPACE + "+", ""))
