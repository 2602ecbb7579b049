from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from panelcast.functions import brands, dates, numbers, text


@pytest.fixture
def apply(table):
    def run(function, data_type, inputs):
        df = table([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return run


def test_whole_count_truncates_before_replacing_negatives(apply):
    predictions = [-3.7, -1.0, -0.9, 0.0, 5.9, 11.2, 380.99, None]
    assert apply(numbers.whole_count, "double", predictions) == [
        12,
        12,
        0,
        0,
        5,
        11,
        380,
        None,
    ]


def test_finite_replaces_nan_and_infinity_with_null(apply):
    assert apply(numbers.finite, "double", [nan, inf, -inf, None, -1e308]) == [
        None
    ] * 4 + [-1e308]


def test_weekday_step_from_friday_is_never_zero(apply):
    steps = apply(
        lambda weekday: dates.weekday_step(weekday, F.lit(5)), "int", range(1, 8)
    )
    assert steps == [3, 4, 5, 6, 7, 1, 2]


def test_parse_date_accepts_only_valid_hyphenated_dates(apply):
    valid = ["2014-03-09", " 2014-3-9  "]
    invalid = [
        "2014-2-30",
        "14-3-9",
        "2014/03/09",
        "2014-03-09 10:00",
        "1899-1-1",
        "2014-3-9\n",
        None,
    ]
    assert (
        apply(dates.parse_date, "string", valid + invalid)
        == [date(2014, 3, 9)] * 2 + [None] * 7
    )


def test_date_parts_at_year_boundary(table):
    df = table([(date(2012, 12, 31),)], "date_t date").withColumns(
        dates.date_parts("date_t")
    )
    expected = {"year": 2012, "month": 12, "day": 31, "dow": 0, "doy": 366, "week": 1}
    assert df.drop("date_t").first().asDict() == expected


def test_plain_label_lowercases_only_ascii(apply):
    labels = [" Lamp NIGHT ", "ÉTÉ", "\tx", "  ", None]
    assert apply(text.plain_label, "string", labels) == [
        "lamp night",
        "ÉtÉ",
        "\tx",
        None,
        None,
    ]


def test_csv_fields(apply):
    lines = ['a,"b,""c""",', '""', 'a"b', '"a"b', '"open']
    assert apply(text.csv_fields, "string", lines) == [
        ["a", 'b,"c"', ""],
        [""],
        None,
        None,
        None,
    ]


def test_get_brand_element_returns_null_for_unknown_brand(table):
    elements = list(range(101, 111))
    df = table(
        [(code, elements) for code in (1, 10, 11, 0, None)],
        "brand int, slots array<int>",
    )
    actual = [row[0] for row in df.select(brands.get_brand_element("slots")).collect()]
    assert actual == [101, 110, None, None, None]
