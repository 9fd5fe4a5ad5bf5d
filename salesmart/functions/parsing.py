"""Parsing of delivered text fields into typed values.

Every parser is total: text that does not have the expected form becomes NULL instead of
raising, and nothing depends on other rows (no format guessing from earlier values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.config import MISSING_TOKENS
from salesmart.functions.labels import strip_space

# A date, or a date and time; the cast then rejects impossible ones. There is no year 0.
_SALE_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Characters a plain decimal number can hold; the cast then checks their arrangement.
_NUMBER = r"\A[0-9eE.+-]+\z"
_INFINITIES = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
_INTEGER = r"\A[0-9+-]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL when the text is NULL or exactly one of the missing-value tokens; else the text."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_sale_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """TIMESTAMP_NTZ named by `yyyy-MM-dd` (midnight) or `yyyy-MM-dd HH:mm:ss`; NULL otherwise.

    Impossible calendar dates such as 2023-02-30 give NULL, as do surrounding spaces,
    day-first forms and any other text.

    `formats` adds date forms of fixed-width numbers, such as `dd/MM/yyyy`, read as midnight.
    """
    c = _col(c)
    further = [F.when(F.length(c) == len(f), F.try_to_date(c, f).cast("timestamp_ntz")) for f in formats]
    return F.coalesce(F.when(c.rlike(_SALE_DATE), c.try_cast("timestamp_ntz")), *further)


def parse_number(c: Column | str) -> Column:
    """DOUBLE of a plainly numeric text (surrounding white space ignored); NULL otherwise.

    A plain number is an optional sign, digits with an optional fraction (or a fraction alone)
    and an optional exponent. Thousands separators, currency signs, hexadecimal, letter
    suffixes such as `1d` and words give NULL; `inf` and `infinity` in any case give the signed
    infinity. Text made only of digits, signs, points and e/E is handed to the cast, which
    accepts exactly the plain arrangements of those characters.
    """
    return number_from_stripped(strip_space(_col(c)))


def number_from_stripped(s: Column) -> Column:
    """`parse_number` of text whose surrounding white space is already removed."""
    infinite = F.lower(s).isin(*_INFINITIES)
    return F.when(s.rlike(_NUMBER) | infinite, s.try_cast("double"))


def parse_transaction_id(c: Column | str, fail_when: Column | None = None) -> Column:
    """BIGINT of an integer id text. A non-integer id fails the job when `fail_when` holds for
    its row (always when not given); otherwise it gives NULL.

    Passing the row's own "is clean" condition keeps the failure tied to the rows that reach the
    output, whatever order the optimizer evaluates filters and projections in.
    """
    s = strip_space(_col(c))
    value = F.when(s.rlike(_INTEGER), s.try_cast("bigint"))
    failing = F.lit(True) if fail_when is None else fail_when
    message = F.concat(F.lit("Transaction id is not an integer: "), F.coalesce(_col(c), F.lit("NULL")))
    return F.coalesce(value, F.when(failing, F.raise_error(message)).cast("bigint"))
