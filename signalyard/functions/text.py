"""Text normalisation expressions.

Trimming strips every character with the Unicode White_Space property, not
just ASCII spaces: landed files carry tabs, CR, no-break spaces and
ideographic spaces around ids and emails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class matching the same set.
WHITESPACE_CLASS = r"\p{IsWhite_Space}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """TRUE when the value is NULL or empty after trimming Unicode white space."""
    return _col(c).isNull() | (trim_unicode(c) == F.lit(""))


def normalize_email(c: str | Column) -> Column:
    """Lower-case a trimmed email; NULL stays NULL and blank becomes empty."""
    email = _col(c)
    # Most emails have nothing to trim, and finding that out is faster than trimming.
    return F.lower(F.when(email.rlike(r"^[!-~]+\z"), email).otherwise(trim_unicode(email)))


def email_domain(normalized_email: str | Column) -> Column:
    """Text after the last '@'; NULL when there is no '@' or nothing after it."""
    e = _col(normalized_email)
    domain = F.substring_index(e, "@", -1)
    return F.when(F.instr(e, "@") > 0, F.nullif(domain, F.lit("")))
