"""Tests for cell and CSV parsing, money rounding and joins. The malformed inputs are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import csv_fields, split_csv_records
from tallyhouse.functions.dates import (
    iso_weekday,
    month_label,
    parse_date,
    timestamp_ntz_literal,
)
from tallyhouse.functions.frames import join_null_safe, create_literal_df, salted_join
from tallyhouse.functions.money import money_sum, round_to_cents
from tallyhouse.functions.text import (
    normalise_text,
    is_blank,
    parse_flag,
    parse_number,
    trim_whitespace,
)
from tallyhouse.settings import Period
from tests.builders import values

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def evaluate(spark, expression, inputs, data_type="STRING"):
    """Evaluate `expression` with `inputs` as column `x` and return an {input: result} dict."""
    df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def test_parse_number_accepts_only_plain_numbers(spark):
    valid_cases = {
        "12": 12,
        " -1.50\t": -1.5,
        "+.5": 0.5,
        "7.": 7,
        "1e3": 1000,
        "\xa02E-2\n": 0.02,
    }
    invalid_inputs = [
        "1,200.00",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "",
        " ",
        ".",
        "1e",
        "1 2",
        "--1",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_number("x"), expected) == expected


def test_parse_flag_accepts_only_true_and_false(spark):
    expected = {
        " TRUE\t": True,
        "False": False,
        "yes": None,
        "1": None,
        "t": None,
        None: None,
    }
    assert evaluate(spark, parse_flag("x"), expected) == expected


def test_text_functions_handle_unicode_whitespace(spark):
    padded = "\t\xa0\N{IDEOGRAPHIC SPACE}CAFÉ  Øst\r\n"
    assert evaluate(spark, trim_whitespace("x"), [padded, None]) == {
        padded: "CAFÉ  Øst",
        None: None,
    }
    assert evaluate(spark, normalise_text("x"), [padded, None]) == {
        padded: "café  øst",
        None: "",
    }
    blank_cases = {
        None: True,
        "": True,
        " \t\xa0\n": True,
        " a ": False,
        "\N{ZERO WIDTH SPACE}": False,
    }
    assert evaluate(spark, is_blank("x"), blank_cases) == blank_cases


@pytest.mark.parametrize(
    ("pattern", "dates", "others"),
    [
        (
            "d/M/yyyy",
            {"1/2/2024": date(2024, 2, 1), "\t29/02/2020\xa0": date(2020, 2, 29)},
            [
                "29/02/2021",
                "1/2/24",
                "2024-02-01",
                "001/2/2024",
                "0/1/2024",
                "1/1/0000",
                "",
                " ",
            ],
        ),
        (
            "M/d/yyyy",
            {"3/4/2024": date(2024, 3, 4)},
            ["13/4/2024", "3/4/2024\nx", "x\n3/4/2024"],
        ),
        ("d.M.yyyy", {"3.4.2024": date(2024, 4, 3)}, ["3x4x2024"]),
        (
            "d-MMM-yy",
            {
                "1-jan-68": date(2068, 1, 1),
                "01-MARCH-69": date(1969, 3, 1),
                "9-May-99": date(1999, 5, 9),
            },
            ["1-Sept-20", "1-Marc-20", "1-03-20", "1-Mar-2020", "31-Apr-20"],
        ),
        (
            "MMM d, yyyy",
            {"July 4, 2021": date(2021, 7, 4)},
            ["Jul 4 2021", "Jul  4, 2021"],
        ),
        (
            "d/M/yyyy H:m",
            {"2/1/2024 23:5": date(2024, 1, 2)},
            ["2/1/2024 24:00", "2/1/2024"],
        ),
        ("yyyy-M-d H:m:s", {"2024-1-2 0:0:59": date(2024, 1, 2)}, ["2024-1-2 0:60:0"]),
        (
            "yyyy-M",
            {"2024-2": date(2024, 2, 1)},
            ["2024-13", "2024-02-01", "2024", "202402"],
        ),
    ],
)
def test_parse_date_accepts_only_valid_dates_matching_pattern(
    spark, pattern, dates, others
):
    expected = dates | dict.fromkeys([*others, None])
    assert evaluate(spark, parse_date("x", pattern), expected) == expected


@pytest.mark.parametrize("pattern", ["dd/MM/yyyy", "d/M", "EEE d/M/yyyy"])
def test_parse_date_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported"):
        parse_date("x", pattern)


def test_extracts_iso_weekday_and_month_label(spark):
    monday = date(2024, 1, 1)
    sunday = date(2023, 12, 31)
    assert evaluate(spark, iso_weekday("x"), [monday, sunday], "DATE") == {
        monday: 1,
        sunday: 7,
    }
    assert evaluate(spark, month_label("x"), [monday, None], "DATE") == {
        monday: "2024-01",
        None: None,
    }


def test_period_requires_at_least_one_day():
    with pytest.raises(ValueError, match="as-of date"):
        Period(as_of=date(2018, 1, 1))


def test_half_cents_round_away_from_zero(spark):
    generator = random.Random(1)
    amounts = [
        Decimal(generator.randrange(-(10**11), 10**11)) / 1000 for _ in range(3000)
    ]
    amounts += map(Decimal, ["1.005", "-1.005", "2.675", "0.004999", "100000000.125"])
    expected = {
        float(a): float(a.quantize(Decimal("0.01"), ROUND_HALF_UP)) for a in amounts
    }
    assert evaluate(spark, round_to_cents("x"), expected, "DOUBLE") == expected


def test_rounding_avoids_negative_zero(spark):
    (rounded,) = evaluate(spark, round_to_cents("x"), [-0.001], "DOUBLE").values()
    assert math.copysign(1, rounded) == 1


def test_money_sum_preserves_precision_with_large_amounts(spark):
    amounts_df = create_literal_df(
        spark, [(1e15,), *[(0.01,)] * 1000, (None,), (-1e15,)], "x DOUBLE"
    )
    assert amounts_df.coalesce(1).select(money_sum("x")).first()[0] == pytest.approx(
        10, abs=1e-9
    )


def test_timestamp_ntz_literal_preserves_wall_clock_time(spark):
    timestamp = datetime(2024, 3, 31, 2, 30, 5, 6)
    actual_df = spark.range(1).select(
        timestamp_ntz_literal(timestamp), timestamp_ntz_literal(timestamp.date())
    )
    assert values(actual_df) == [(timestamp, datetime(2024, 3, 31))]


def split_csv(spark, texts):
    return evaluate(spark, F.transform(split_csv_records("x"), csv_fields), texts)


def test_csv_parser_handles_edge_cases(spark):
    expected = {
        f'{BYTE_ORDER_MARK}"a",b\r\n\r\n\n1,""\n': [["a", "b"], ["1", None]],
        '"x\r\n\r\ny","say ""hi"", ok", z ': [["x\r\n\r\ny", 'say "hi", ok', " z "]],
        ',\n""\n \n': [[None, None], [None], [" "]],
        'a\rb,5" nail\nc': [["a\rb", '5" nail'], ["c"]],
        BYTE_ORDER_MARK: [],
        "": [],
        None: None,
    }
    assert split_csv(spark, expected) == expected


def test_csv_parser_handles_very_long_fields_and_records(spark):
    text = '"' + 'a""\n' * 100_000 + '"' + ",b" * 20_000
    assert split_csv(spark, [text])[text] == [['a"\n' * 100_000, *["b"] * 20_000]]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n\r é\\', max_size=5), min_size=1, max_size=5),
        max_size=20,
    )
)
def test_csv_parser_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    (actual,) = split_csv(spark, [buffer.getvalue()]).values()
    assert actual == [[field or None for field in record] for record in records]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key STRING, x INT")
    right_df = create_literal_df(spark, [(None, 3)], "key STRING, y INT")
    assert values(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("a", 2, None),
    ]


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) < 9000 / 5
