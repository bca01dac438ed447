"""Column expressions for review text: stripping, emoji removal, keyword flags.

All of these stay inside the JVM (built-in string and regex functions), so
they take part in whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a text: the Unicode White_Space
# property plus the separators U+001C-U+001F (the set Python's str.strip uses).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text a review page shows instead of a photo-only review body.
PLACEHOLDER = "The media could not be loaded."

# Code-point ranges deleted as emoji, in this order: U+24C2-U+1F251,
# U+1F300-U+1F64F, U+1F680-U+1F6FF.  The first range also covers Chinese,
# Japanese and Korean letters; newer emoji such as U+1F922 are outside all
# three and survive.
EMOJI_RANGES = (("24C2", "1F251"), ("1F300", "1F64F"), ("1F680", "1F6FF"))

# Keywords flagged by default: complaints about a missing scent.
DEFAULT_KEYWORDS = "scent|smell|fragrance"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``); NULL stays NULL."""
    return F.btrim(_as_col(c), F.lit(WHITESPACE))


def is_blank_or_placeholder(c: Column | str) -> Column:
    """True when the stripped text is empty or the photo placeholder; NULL for NULL."""
    stripped = strip_text(c)
    return (stripped == F.lit("")) | (stripped == F.lit(PLACEHOLDER))


def emoji_class(ranges=EMOJI_RANGES) -> str:
    """A Java/RE2 character class matching any code point in ``ranges``."""
    return "[" + "".join(f"\\x{{{lo}}}-\\x{{{hi}}}" for lo, hi in ranges) + "]"


def remove_emoji(c: Column | str, ranges=EMOJI_RANGES) -> Column:
    """Delete every code point inside ``ranges``; everything else is kept as is."""
    return F.regexp_replace(_as_col(c), emoji_class(ranges) + "+", "")


# What each kind of i matches under simple case folding.
_KINDS_OF_I = {"i": "[iI]", "\u0130": "\u0130", "\u0131": "\u0131"}


def keyword_pattern(keywords: str) -> str:
    """Regex for "contains any '|'-separated keyword", case-folded.

    Keywords are literal substrings (quoted with ``\\Q...\\E``).  ``(?iu)``
    makes Java compare characters under Unicode case folding, so 'ſ'
    (U+017F) matches 's'.  It would also take 'İ' and 'ı' for an 'i', which
    simple folding does not, so the kinds of i are spelled out.
    """
    parts = [k.replace("\\E", "\\E\\\\E\\Q") for k in keywords.split("|")]
    pattern = "(?iu)" + "|".join(f"\\Q{p}\\E" for p in parts).replace("I", "i")
    head, body = pattern[:5], pattern[5:]
    for letter, kinds in _KINDS_OF_I.items():
        body = body.replace(letter, f"\\E(?-i:{kinds})\\Q")
    return head + body


def _folded_letters() -> tuple[str, str]:
    """All characters that simple case folding changes, and what it makes of them."""
    changed = {}
    for c in map(chr, range(128, sys.maxunicode + 1)):
        folds = [f for f in (c.casefold(), c.lower()) if len(f) == 1]
        if folds and folds[0] != c:
            changed[c] = folds[0]
    return "".join(changed), "".join(changed.values())


def fold_case(text: Column) -> Column:
    """``text`` under simple Unicode case folding: 'S' and 'ſ' become 's', 'İ' and 'ß' stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    old, new = _folded_letters()
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, letters + old, letters.lower() + new))


def keyword_flag(text: Column | str, keywords: Column | str = DEFAULT_KEYWORDS) -> Column:
    """True when ``text`` contains any keyword as a substring; NULL when text is NULL.

    ``keywords`` is either a Python string (one pattern compiled once per
    task) or a Column holding a keyword list per row.  Lists in columns are
    sought as plain substrings, so nothing is compiled per row.
    """
    t = _as_col(text)
    if isinstance(keywords, str):
        return t.rlike(keyword_pattern(keywords))
    folded = fold_case(t)
    return F.exists(keyword_list(keywords), lambda k: F.contains(folded, k))


def keyword_list(keywords: Column | str) -> Column:
    """The keywords of a '|'-separated list, case-folded."""
    return F.split(fold_case(_as_col(keywords)), r"\|", -1)


def split_lines(blocks: Column | str) -> Column:
    """Join an array of text blocks with no separator and split on newline.

    Empty strings are kept, so an empty array gives ``['']``.
    """
    return F.split(F.array_join(_as_col(blocks), ""), "\n", -1)


def clean_lines(lines: Column | str) -> Column:
    """Stripped lines that are neither blank nor the placeholder, in order."""
    stripped = F.transform(_as_col(lines), lambda x: strip_text(x))
    return F.filter(stripped, lambda x: (x != F.lit("")) & (x != F.lit(PLACEHOLDER)))
