"""Unit tests for column expressions. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from chairside.functions.dates import monday_on_or_after, monday_on_or_before
from chairside.functions.measures import percent, whole_percent
from chairside.functions.parsing import parse_count, parse_money, parse_timestamp
from chairside.functions.services import category_name, category_rank
from chairside.functions.text import (
    is_filled,
    letter_label,
    name_key,
    title_case,
    zero_pad,
)
from tests.exports import column_name


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_parse_money_supports_all_export_formats(spark):
    amounts = {
        "$1,234.56": "1234.56",
        "($12.00)": "-12",
        "\xa0($1,2)\t": "-12",
        "-$12.00": "-12",
        "$ 45.5\n": "45.5",
        "+.5": "0.5",
        "7.": "7",
        "1.005": "1.01",
        "(1.005)": "-1.01",
        "1.5E2": "150",
        "4e-400": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert_maps(
        spark, parse_money, {text: Decimal(amount) for text, amount in amounts.items()}
    )


def test_parse_money_returns_null_for_malformed_or_overflowing_values(spark):
    malformed = [
        None,
        "",
        " ",
        "nan",
        "Infinity",
        "12d",
        "1 2",
        "(-5)",
        "( 5)",
        "(5",
        "()",
        ".",
        "1e",
        "٣",
        "0x1F",
    ]
    overflowing = ["9999999999999999.995", "1e16", "1e999999999999", "9" * 5000]
    assert_maps(spark, parse_money, dict.fromkeys(malformed + overflowing))


def test_parse_timestamp_supports_four_formats_without_time_zone(spark):
    expected = {
        "3/5/2024 2:07 PM": datetime(2024, 3, 5, 14, 7),
        "\xa003/05/2024 02:07 am\n": datetime(2024, 3, 5, 2, 7),
        "12/12/2012 12:12 AM": datetime(2012, 12, 12, 0, 12),
        " 12/31/2024 12:59 pM": datetime(2024, 12, 31, 12, 59),
        "2/29/2024": datetime(2024, 2, 29),
        "2024-03-05 14:07:09 ": datetime(2024, 3, 5, 14, 7, 9),
        "2024-03-05": datetime(2024, 3, 5),
        # This time falls in a daylight saving gap in the session time zone.
        "3/10/2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
    }
    assert_maps(spark, parse_timestamp, expected)


def test_parse_timestamp_returns_null_for_unsupported_or_out_of_range_values(spark):
    unsupported = [
        None,
        "",
        "Total",
        "2024",
        "2024-3-5",
        "2024-03-05T14:07:00",
        "2024-03-05 14:07",
        "3/5/24",
        "3/5/2024 2:07",
    ]
    out_of_range = [
        "2/30/2024",
        "13/1/2024",
        "3/5/2024 13:00 PM",
        "3/5/2024 0:30 AM",
        "3/5/2024 2:60 PM",
        "0000-01-01",
    ]
    out_of_range += ["2023-02-29", "2024-03-05 24:00:00", "2024-03-05 23:59:60"]
    assert_maps(spark, parse_timestamp, dict.fromkeys(unsupported + out_of_range))


def test_parse_count_accepts_only_plain_integers(spark):
    assert_maps(
        spark,
        parse_count,
        {"\t+02 ": 2, "-3": -3, "1.0": None, "1,000": None, "": None, "9" * 20: None},
    )


def test_name_key_normalizes_case_and_whitespace_but_preserves_accents(spark):
    expected = {"\xa0ANA \t Lee ": "ana lee", "Émile": "émile", "Nana": "nana"}
    assert_maps(
        spark, name_key, expected | dict.fromkeys([None, "", "\xa0", " NaN", "None"])
    )


def test_title_case_treats_non_letters_as_word_boundaries(spark):
    expected = {
        "mary-jo o'neil": "Mary-Jo O'Neil",
        "ÉMILE ñu": "Émile Ñu",
        "a2b 𠀀x": "A2B 𠀀x",
        "": "",
        None: None,
    }
    assert_maps(spark, title_case, expected)


def test_is_filled_treats_whitespace_as_empty(spark):
    assert_maps(
        spark, is_filled, {None: False, "": False, " \t\xa0　": False, " 0": True}
    )


def test_zero_pad_does_not_truncate(spark):
    assert_maps(
        spark,
        lambda number: zero_pad(number, 4),
        {7: "0007", 9999: "9999", 10000: "10000"},
        "bigint",
    )


def test_letter_labels_match_spreadsheet_column_names(spark):
    numbers = [*range(1, 800), 18_278, 18_279, 10**12]
    assert_maps(
        spark,
        letter_label,
        {number: column_name(number) for number in numbers},
        "bigint",
    )


def test_item_is_assigned_first_matching_category(spark):
    expected = {
        "Keratin + CUT": "keratin",
        "Color Consultation": "color",
        "Highlights": "color",
        "Haircut": "cut",
    }
    expected |= {
        "Consultation": "consultation",
        "Blowout": "other",
        None: "other",
        "x" * 9000 + "cut": "cut",
    }
    assert_maps(spark, lambda item: category_name(category_rank(item)), expected)


def test_percent_rounds_half_up(spark):
    pairs = spark.range(1, 1201).select(
        F.col("id").alias("whole"), F.explode(F.sequence(F.lit(0), "id")).alias("part")
    )
    expected = F.expr("CAST((2000 * part + whole) DIV (2 * whole) AS DOUBLE) / 10")
    assert pairs.filter(percent("part", "whole") != expected).isEmpty()


def test_whole_percent_rounds_half_to_even(spark):
    assert_maps(
        spark,
        lambda numerator: whole_percent(numerator, F.lit(200)),
        {1: 0, 3: 2, 5: 2, 199: 100},
        "int",
    )


def test_monday_helpers_align_dates_to_monday():
    assert (
        monday_on_or_after(date(2026, 8, 1))
        == monday_on_or_after(date(2026, 8, 3))
        == date(2026, 8, 3)
    )
    assert (
        monday_on_or_before(date(2026, 8, 2))
        == monday_on_or_before(date(2026, 7, 27))
        == date(2026, 7, 27)
    )
