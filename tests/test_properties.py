"""Parsers and the label normaliser against plain Python versions of the same rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.functions import normalize_label, parse_number, parse_sale_date

_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INF = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)
_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0　"


def python_number(text):
    if text is None:
        return None
    s = text.strip()
    if _NUMBER.fullmatch(s) or _INF.fullmatch(s):
        return float(s)
    return None


def python_date(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def python_label(text):
    out, previous_letter = [], False
    for ch in text.strip(_WS):
        letter = ch.isascii() and ch.isalpha()
        out.append((ch.lower() if previous_letter else ch.upper()) if letter else ch)
        previous_letter = letter
    return "".join(out)


def _evaluate(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


number_text = st.text(alphabet="0123456789.eE+-, $dxinfINFtya \t", max_size=8)
date_text = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}"),
    st.text(alphabet="0123456789- :/", min_size=8, max_size=20),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
)
label_text = st.text(alphabet="abcXYZ-'&3 \t ", max_size=12)


@settings(max_examples=4, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=200))
def test_numbers_match_python(spark, values):
    for text, got in zip(values, _evaluate(spark, parse_number, values)):
        want = python_number(text)
        assert (got is None and want is None) or (got == want) or (math.isinf(got) and got == want), (text, got, want)


@settings(max_examples=4, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=200))
def test_dates_match_python(spark, values):
    for text, got in zip(values, _evaluate(spark, parse_sale_date, values)):
        assert got == python_date(text), (text, got)


@settings(max_examples=4, deadline=None)
@given(st.lists(label_text, min_size=50, max_size=200))
def test_labels_match_python(spark, values):
    for text, got in zip(values, _evaluate(spark, normalize_label, values)):
        assert got == python_label(text), (text, got)
