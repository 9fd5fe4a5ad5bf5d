"""Text standardisation and fixed label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.config import AGE_BANDS, MONTH_NAMES, UNKNOWN_AGE_BAND

# White space removed from both ends of a field: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, space, NEL, no-break space and the Unicode space characters (as Python's str.strip).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels made only of ASCII letters and spaces title-case with `initcap` alone.
_PLAIN_LABEL = r"\A[A-Za-z ]*\z"

# Split point in front of every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space, including tabs, newlines and Unicode spaces, from both ends.

    Text that starts and ends with a visible ASCII character, nearly all of it, is not searched for white space.
    """
    c = _col(c)
    bare = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def normalize_label(c: Column | str) -> Column:
    """Strip, then title-case: a letter at the start or after any non-letter is upper case,
    every other letter lower case (`men's wear` -> `Men'S Wear`, `3d printing` -> `3D Printing`).

    Each piece produced by the split starts with a letter (or is the leading run of
    non-letters) and holds no non-letter followed by a letter, so `initcap` of a piece
    upper-cases exactly its first letter. Labels of ASCII letters and spaces only, nearly all
    of them, take `initcap` directly.
    """
    stripped = strip_space(c)
    plain = stripped.rlike(_PLAIN_LABEL)
    pieces = F.split(stripped, _WORD_START)
    general = F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")
    return F.when(plain, F.initcap(stripped)).otherwise(general)


def age_band(c: Column | str) -> Column:
    """Age band label; the bands are closed ranges with gaps, and the gaps fall into '60+'."""
    age = _col(c)
    return (
        F.when(age.isNull(), F.lit(UNKNOWN_AGE_BAND))
        .when(age < 18, F.lit("<18"))
        .when(age.between(18, 25), F.lit("18-25"))
        .when(age.between(26, 35), F.lit("26-35"))
        .when(age.between(36, 45), F.lit("36-45"))
        .when(age.between(46, 60), F.lit("46-60"))
        .otherwise(F.lit("60+"))
    )


def band_order(c: Column | str) -> Column:
    """Position of an age band label in age order, from 1; NULL for any other label."""
    pos = F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), _col(c))
    return F.nullif(pos, F.lit(0)).cast("int")


def month_name(c: Column | str) -> Column:
    """Short English month name of a month number 1-12."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(c).cast("int"))
