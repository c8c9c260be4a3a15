"""Column-level text helpers. All are native Spark expressions (Java regex), so they run
inside whole-stage code generation with no Python worker.

Java regex notes: ``(?U)`` makes ``\\w``, ``\\d``, ``\\s`` and ``\\b`` Unicode-aware, matching
the behaviour of Python's ``re`` on text; a literal ``[`` inside a class must be escaped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode whitespace, as Python's str.isspace() sees it (it includes the four ASCII
# separator controls U+001C..U+001F, which Java's White_Space property omits).
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_WS = "(?U)" + WHITESPACE_CLASS


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (like Python's ``str.strip()``)."""
    return F.regexp_replace(col_of(c), f"^{_WS}+|{_WS}+$", "")


# The characters Python's str.isspace() accepts, for regex-free blank tests.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def is_blank(c: str | Column) -> Column:
    """True for an empty or whitespace-only text, NULL for NULL (a character translation,
    no regex)."""
    return F.length(F.translate(col_of(c), WHITESPACE_CHARS, "")) == 0


def collapse_whitespace(c: str | Column) -> Column:
    """Turn every run of Unicode whitespace into a single space."""
    return F.regexp_replace(col_of(c), f"{_WS}+", " ")


def word_count(c: str | Column) -> Column:
    """Pieces between single spaces, empty pieces counted; the empty text has 1; NULL gives NULL.

    Only the space character splits: tabs and newlines stay inside a piece.
    """
    return F.size(F.split(col_of(c), " ", -1))


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(col_of(c))


def has_non_ascii(c: str | Column) -> Column:
    return col_of(c).rlike(r"[^\x{00}-\x{7F}]")


# Scrub steps, in order. Each is followed by a whitespace collapse.
# (1) backslash, slash, newline and tab are deleted outright.
_SCRUB_DELETE = r"[\\/\n\t]"
# (2) a run of two or more x that starts a word, with the rest of that word.
_SCRUB_MARKER_WORD = r"(?U)(?<!\w)[xX]{2,}\w*"
# (3) ASCII punctuation except $ < > { } becomes a space.
_SCRUB_PUNCT = r"""[!"#%&'()*+,\-./:;=?@\[\]^_`|~]"""
# (4) any remaining run of two or more x becomes a space.
_SCRUB_MARKER_RUN = r"[xX]{2,}"


_KEPT_UNDERSCORE = "\ue000"  # a private-use character, stands for underscores while others are removed


def scrub_redactions(c: str | Column, keep: Iterable[str] = ()) -> Column:
    """Remove redaction markers, slashes, line breaks and punctuation; NULL stays NULL.
    Placeholders named in ``keep`` stay whole.

    'Paid XXXX on XX/XX/2020, ref xxxx77; see abcxxx.' becomes 'Paid on ref see abc'.
    Whitespace is collapsed once, at the end: no step looks at whitespace (the marker
    rule's word boundary treats every whitespace character alike, and no deletion spans
    one), so this equals collapsing after every step, with three fewer passes.
    """
    x = F.regexp_replace(col_of(c), _SCRUB_DELETE, "")
    joined = [name for name in keep if "_" in name]
    for name in joined:
        x = F.replace(x, F.lit(name), F.lit(name.replace("_", _KEPT_UNDERSCORE)))
    x = F.regexp_replace(x, _SCRUB_MARKER_WORD, "")
    x = F.regexp_replace(x, _SCRUB_PUNCT, " ")
    x = F.regexp_replace(x, _SCRUB_MARKER_RUN, " ")
    x = F.translate(x, _KEPT_UNDERSCORE, "_") if joined else x
    return F.btrim(collapse_whitespace(x), F.lit(" "))


def strip_non_alphanumeric(c: str | Column) -> Column:
    """Delete every character other than ASCII letters, digits and (Unicode) whitespace."""
    return F.regexp_replace(col_of(c), rf"(?U)[^a-zA-Z0-9{WHITESPACE_CLASS}]", "")


def newlines_to_spaces(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"\r\n|[\r\n]", " ")
