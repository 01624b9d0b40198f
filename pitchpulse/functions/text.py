"""Text and time column functions.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it runs inside whole-stage code generation with no Python
on the executors.

Spark's ``\\s`` and ``\\w`` are ASCII-only, while the post pipeline defines
white space and word characters over Unicode.  The character classes below
spell the Unicode sets out for Java's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters ``str.isspace`` accepts): the ASCII
# controls TAB..CR and FS..US, NEL, and every space separator.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Unicode word characters: letters, digits and numerals, and the underscore.
WORD = r"\p{L}\p{N}_"
# Characters that survive cleaning besides white space: ASCII letters and
# digits plus the Latin-1 letters block U+00C0..U+00FF.
KEPT = r"a-zA-Z0-9À-ÿ"

# ISO date-time: date, space or T, hh:mm:ss, optional fraction, optional zone.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

MIN_TEXT_LENGTH = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Normalise a raw post for analysis.

    In order: null becomes empty; trim; lower-case; URLs (``http`` or ``www``
    and the non-space run after it, with no word boundary) become a space;
    ``@`` mentions become a space; ``#`` is deleted; every character other than
    ASCII letters, digits, U+00C0..U+00FF and white space becomes a space;
    white-space runs collapse to one space and the ends are trimmed.
    """
    # White space at the ends goes in the last step; looking for its end takes time here.
    s = F.lower(F.coalesce(_col(text).cast("string"), F.lit("")))
    s = F.regexp_replace(s, rf"(?:http|www)[^{WHITESPACE}]+", " ")
    s = F.regexp_replace(s, rf"@[{WORD}]+", " ")
    s = F.regexp_replace(s, "#", "")
    s = F.regexp_replace(s, rf"[^{KEPT}{WHITESPACE}]", " ")
    return F.trim(F.regexp_replace(s, rf"[{WHITESPACE}]+", " "))


def long_enough(text: Column | str, min_length: int = MIN_TEXT_LENGTH) -> Column:
    """True when the text has at least ``min_length`` code points."""
    return F.length(_col(text)) >= min_length


def is_blank(text: Column | str) -> Column:
    """True for empty or all-white-space text; null for null text."""
    return _col(text).rlike(rf"^[{WHITESPACE}]*$")


def has_text(text: Column | str) -> Column:
    """True when the text is neither null nor blank."""
    c = _col(text)
    return c.isNotNull() & ~is_blank(c)


def match_slug(name: Column | str) -> Column:
    """Match identifier from a match name.

    Lower-cases, turns each run of characters outside ``a-z0-9`` into one
    underscore and strips underscores at both ends; null stays null.
    """
    s = F.regexp_replace(F.lower(_col(name)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def split_tokens(text: Column | str) -> Column:
    """Lower-cased text split on white-space runs, with no empty tokens."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.filter(F.split(lowered, rf"[{WHITESPACE}]+"), lambda t: t != "")


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of two or more Unicode word characters, lower-cased."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(rf"[{WORD}]{{2,}}"), 0)


def parse_iso_timestamp(value: Column | str) -> Column:
    """Parse an ISO date-time string as UTC; anything else gives null.

    Accepted: ``YYYY-MM-DD``, a space or ``T``, ``hh:mm:ss``, an optional
    fraction and an optional ``Z`` or ``+hh:mm`` zone.  Strings without a zone
    are read as UTC whatever the session time zone is.
    """
    c = _col(value).cast("string")
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def hour_floor(ts: Column | str) -> Column:
    """Floor a timestamp to the hour in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
