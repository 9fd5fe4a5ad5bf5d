import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    age_band,
    band_order,
    missing_to_null,
    month_name,
    normalize_label,
    parse_number,
    parse_sale_date,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_become_null_and_other_text_is_kept(spark):
    values = ["NA", "null", "", "#N/A", "-1.#QNAN", "na", " NA", "N/A ", "x"]
    assert _one(spark, missing_to_null, values) == [None, None, None, None, None, "na", " NA", "N/A ", "x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("2024-01-01 10:11:12", dt.datetime(2024, 1, 1, 10, 11, 12)),
        ("2099-12-31", dt.datetime(2099, 12, 31)),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2023-02-30", None),
        ("2023-02-29", None),
        ("2024-13-01", None),
        ("2024-01-01 24:00:00", None),
        ("2024-01-01 23:59:60", None),
        (" 2024-01-01", None),
        ("2024-01-01 ", None),
        ("01/02/2024", None),
        ("20240101", None),
        ("2024-1-1", None),
        ("bad-date", None),
        (None, None),
    ],
)
def test_sale_date_parsing(spark, text, expected):
    assert _one(spark, parse_sale_date, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2", 2.0),
        ("2.0", 2.0),
        ("2e0", 2.0),
        (" 7\t", 7.0),
        (".5", 0.5),
        ("-1", -1.0),
        ("+3", 3.0),
        ("1E3", 1000.0),
        ("100000.01", 100000.01),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("INF", math.inf),
        ("1,000", None),
        ("$5", None),
        ("1d", None),
        ("0x1p3", None),
        ("NaN", None),
        ("abc", None),
        ("25.5.1", None),
        ("", None),
        (None, None),
    ],
)
def test_number_parsing(spark, text, expected):
    assert _one(spark, parse_number, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("home-garden", "Home-Garden"),
        ("men's wear", "Men'S Wear"),
        ("3d printing", "3D Printing"),
        (" male\t", "Male"),
        ("mALE", "Male"),
        ("  ", ""),
        ("FEMALE\n", "Female"),
        ("sports & outdoors", "Sports & Outdoors"),
        (" toys　", "Toys"),
    ],
)
def test_label_normalisation(spark, text, expected):
    assert _one(spark, normalize_label, [text]) == [expected]


def test_age_bands_keep_their_gaps(spark):
    ages = [None, 17.9, 18.0, 20.0, 25.0, 25.5, 26.0, 30.0, 35.5, 40.0, 45.5, 50.0, 60.0, 60.5, 61.0]
    expected = ["Unknown", "<18", "18-25", "18-25", "18-25", "60+", "26-35", "26-35", "60+", "36-45", "60+",
                "46-60", "46-60", "60+", "60+"]
    assert _one(spark, age_band, ages, "double") == expected


def test_band_order_and_month_names(spark):
    assert _one(spark, band_order, ["<18", "18-25", "60+", "Unknown", None]) == [1, 2, 6, None, None]
    assert _one(spark, month_name, [1, 6, 12], "int") == ["Jan", "Jun", "Dec"]


def test_non_ascii_labels_take_the_general_path(spark):
    # Made-up labels: a Kelvin sign, a dotted capital I and an accented word.
    values = ["Kelvin", "İstanbul x", "café crème"]
    out = _one(spark, normalize_label, values)
    assert out[0] == "Kelvin"
    assert out[2] == "Café Crème"


@pytest.mark.parametrize("parse, text", [(parse_sale_date, "0000-01-01"), (parse_sale_date, "2024-01-01\n"), (parse_sale_date, "２024-01-01"), (parse_number, "\x015"), (parse_number, "5\n.")])
def test_text_outside_the_exact_form_is_missing(spark, parse, text):
    assert _one(spark, parse, [text]) == [None]


def test_parsers_check_a_text_as_a_whole(spark):
    rows = spark.createDataFrame([("1", "2024-01-01", "toys")], "n string, d string, l string")
    plan = rows.select(parse_number("n"), parse_sale_date("d"), normalize_label("l"))._jdf.queryExecution().analyzed().toString()
    assert "translate(" not in plan  # looks up one character after the other
