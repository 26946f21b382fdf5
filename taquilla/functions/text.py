"""Text cleaning and accent/case-insensitive match keys as Column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a value: the Unicode White_Space
# characters (tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space,
# en quad .. hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the ASCII
# separators U+001C..U+001F, which Python's str.strip() also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values that mean "missing" after cleaning: exactly these, case-sensitive.
NULL_TOKENS = ("nan", "None", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    Most values begin and end with a printable ASCII character; comparing those two takes a
    fraction of the time that looking for every kind of white space does.
    """
    c = _col(c)
    plain = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(plain, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Turn values equal to one of ``tokens`` into null."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column | str) -> Column:
    """The cleaning rule for every text value of a sales record.

    Outer white space goes, each remaining tab, LF or CR becomes one space
    (so ``'a\\r\\nb'`` becomes ``'a  b'``), then ``'nan'``, ``'None'`` and the
    empty string become null. Inner runs of spaces, case and accents stay.
    The rule is idempotent.
    """
    text = strip_outer(c)
    broken = text.contains("\t") | text.contains("\n") | text.contains("\r")
    return null_tokens(F.when(broken, F.translate(text, "\t\n\r", "   ")).otherwise(text))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Composed Latin letters and their unaccented base letter.

    Derived from Unicode: every letter from Latin-1 Supplement to Latin
    Extended Additional, Vietnamese included, whose compatibility
    decomposition is one ASCII letter plus combining marks.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x1F00):
        ch = chr(cp)
        base = "".join(
            x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x)
        )
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def match_key(c: Column | str, trailing_spaces_only: bool = False) -> Column:
    """Key that compares text ignoring case, accents and outer white space.

    Composed (``'á'``) and decomposed (``'a'`` + U+0301) accents both reduce to
    the base letter; inner spacing and punctuation still count. The result is
    a plain string, so it hashes, broadcasts and shuffles like any key. With
    ``trailing_spaces_only`` only trailing blanks are ignored, as a padded
    collation does for stored keys.
    """
    src, dst = _accent_table()
    trimmed = F.regexp_replace(_col(c), r" +\z", "") if trailing_spaces_only else strip_outer(c)
    base = F.regexp_replace(F.translate(trimmed, src, dst), r"\p{M}+", "")
    return F.lower(base)
