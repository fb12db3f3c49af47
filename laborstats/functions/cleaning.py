"""Line cleaning expressions for delivered text files.

Two tokenising dialects exist:

* ``aligned`` (batch loader): fields are separated by a run of tabs or by
  two or more whitespace characters, so space-aligned lines parse too.
* ``tab`` (stream loader): fields are separated by every single tab.

Both strip Unicode whitespace (tabs and no-break spaces included) from the
ends of the line and of each field, collapse inner whitespace runs to one
space, remove whole-field double quotes (undoubling inner quotes), and turn
an empty unquoted field into NULL.

"Whitespace" is Python's notion of it: Unicode White_Space plus the
information separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters: Unicode White_Space plus the information
# separators U+001C..U+001F, which is exactly what Python's str.isspace and
# str.strip treat as whitespace.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regular-expression character class.  Listing the
# characters keeps matching to a table lookup instead of Unicode property
# tests.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Characters listed one by one are looked up in a table; a range would be compared for every character.
ASCII_WHITESPACE = r"[\n\x0B\f\r\x1C\x1D\x1E\x1F]"
EDGES = f"^{WHITESPACE}+|{WHITESPACE}+$"
ALIGNED_SEPARATOR = f"{WHITESPACE}{{2,}}|\t+"
TAB_SEPARATOR = "\t"
INNER_RUNS = f"{WHITESPACE}+"
WHOLLY_QUOTED = r'^"(?:[^"]|"")*"$'
# Optionally signed integer, and a decimal of at most 14 integer and 4 fractional digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]{1,14}(\.[0-9]{0,4})?|\.[0-9]{1,4})$"

DIALECTS = ("aligned", "tab")


def strip_edges(text: Column) -> Column:
    """Remove whitespace, tabs and no-break spaces included, from both ends."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def spaces_for_whitespace(text: Column) -> Column:
    """Every whitespace character other than the tab becomes a plain space.

    A character-by-character mapping, much cheaper than a Unicode character
    class in a regular expression.  Cleaning maps all of these to a space
    anyway, so doing it first changes no field.
    """
    others = WHITESPACE_CHARS.replace("\t", "")
    # Few lines hold any of them or go beyond ASCII, and to look for that costs less than to map every character.
    unusual = (F.octet_length(text) != F.char_length(text)) | text.rlike(ASCII_WHITESPACE)
    return F.when(unusual, F.translate(text, others, " " * len(others))).otherwise(text)


def split_fields(line: Column, dialect: str) -> Column:
    """Strip the line's ends, then split it into raw fields by the dialect.

    Whitespace is first mapped to spaces (tabs kept), so both the stripping
    and the separators only deal with spaces and tabs.  For the aligned
    dialect every separator match is replaced by one tab; no other tab can
    remain (a lone tab is itself a separator), so a split on the single tab
    gives the same fields, and a one-character split avoids compiling the
    separator pattern again for every line.  Fields keep plain spaces where
    the line had other whitespace; :func:`tidy_field` maps those to spaces
    in any case.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")
    stripped = F.btrim(spaces_for_whitespace(line), F.lit(" \t"))
    if dialect == "aligned":
        stripped = F.regexp_replace(stripped, "[ \t]{2,}|\t", TAB_SEPARATOR)
    return F.split(stripped, TAB_SEPARATOR, -1)


def tidy_split_field(raw: Column, dialect: str) -> Column:
    """:func:`tidy_field` for a field produced by :func:`split_fields`.

    Such a field holds no tab and no whitespace but plain spaces.  In the
    aligned dialect it cannot hold two spaces in a row either (that would
    have been a separator), so trimming is all that is left to do.
    """
    text = F.trim(raw)
    if dialect == "aligned":
        return text
    return F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def tidy_field(raw: Column) -> Column:
    """Trim a raw field and collapse its inner whitespace runs to one space."""
    return F.regexp_replace(strip_edges(raw), INNER_RUNS, " ")


def unquote_field(text: Column) -> Column:
    """Remove whole-field double quotes and NULL an empty unquoted field.

    A field wholly in double quotes loses them and ``""`` inside becomes
    ``"``; a quoted empty field stays the empty string.  An empty unquoted
    field, or a field past the end of the line, is NULL.
    """
    unquoted = F.replace(F.regexp_extract(text, r'^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    # The cheap prefix test spares the pattern for the usual unquoted field.
    quoted = text.startswith('"') & text.rlike(WHOLLY_QUOTED)
    return F.when(quoted, unquoted).when(text != "", text)


def clean_field(raw: Column) -> Column:
    """:func:`tidy_field` then :func:`unquote_field`, as one expression."""
    return unquote_field(tidy_field(raw))


def header_names(header_line: Column) -> Column:
    """Column names of a header line: split on tabs, trimmed and lower-cased."""
    return F.transform(
        F.split(strip_edges(header_line), TAB_SEPARATOR, -1),
        lambda name: F.lower(strip_edges(name)),
    )


def is_integer_text(text: Column) -> Column:
    """An optionally signed integer that fits in 32 bits."""
    return text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """A decimal with at most 14 integer and 4 fractional digits."""
    return text.rlike(DECIMAL_TEXT)
