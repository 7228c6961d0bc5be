"""Test scalar casts, strict JSON, quoting and timestamps. Malformed inputs are deliberately crafted."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from talkmill.functions.documents import parse_json_object, parse_variant_object
from talkmill.functions.quoting import split_fields, split_records, unquote_csv
from talkmill.functions.text import quote_literal, normalize_text, words
from talkmill.functions.times import (
    to_local_time,
    to_partition_month,
    truncate_epoch_seconds,
)
from talkmill.functions.values import cast_or_null


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"x": pa.array(texts, pa.string())}))
    return dict(df.selectExpr("x", expression).collect())


@pytest.mark.parametrize(
    ("sql_type", "valid", "invalid"),
    [
        (
            "bigint",
            {"-12": -12, "+3": 3},
            ["1.0", " 1", "1\n", "1e3", "9223372036854775808", "١"],
        ),
        ("smallint", {"32767": 32767}, ["32768"]),
        (
            "decimal(18,6)",
            {"-0.0000005": Decimal("-0.000001"), "2.4999994": Decimal("2.499999")},
            ["999999999999.9999995", "1,5"],
        ),
        (
            "double",
            {"1.5E-3": 0.0015, ".5": 0.5, "1e308": 1e308},
            ["1e309", "NaN", "5d", "0x1p3"],
        ),
        ("float", {"0.25": 0.25}, ["1e39", "9" * 39]),
        ("boolean", {"TRUE": True, "fAlse": False}, ["1", "yes", "t", "true "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-2", "2025", "1/2/2025"],
        ),
        ("binary", {"QUJD": b"QUJD", "é": "é".encode()}, []),
    ],
)
def test_casts_valid_fields_and_returns_null_for_invalid_fields(
    spark, sql_type, valid, invalid
):
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate(spark, cast_or_null("x", sql_type), list(expected)) == expected


def test_timestamps_without_offset_default_to_utc(spark):
    expected = {
        "1970-01-02": 86_400_000_000,
        "1970-01-01T00:01": 60_000_000,
        "1970-01-01T00:01Z": 60_000_000,
        "1970-01-01T00:00:01.1234567": 1_123_456,
        "1970-01-01T05:30:00+05:30": 0,
        "1970-01-01T05:30+0530": 0,
        "1969-12-31T20:00:00-04": 0,
        "1970-01-01T25:00:00Z": None,
        "01/02/1970 00:00": None,
        "00:00:01": None,
    }
    assert (
        evaluate(
            spark, f"unix_micros({cast_or_null('x', 'timestamp')})", list(expected)
        )
        == expected
    )


def test_json_object_validity_matches_strict_parser(spark):
    document = (
        '{"a": [{"t": "x\\n", "f": {"r": 1}}, null],\n "b": "y", "c": [1.5e3, true]\n}'
    )
    texts = {
        document,
        document * 2,
        f"{document},{document}",
        f"[{document}]",
        "{'a': 1}",
    }
    texts |= {'{"c": NaN}', '{"a": 7, "b": {}}', f'{document}, "b": 1'}
    for offset in range(len(document) + 1):
        texts |= {document[:offset], document[:offset] + document[offset + 1 :]}
        for char in '"\\\n,]}0x':
            texts |= {
                document[:offset] + char + document[offset + skip :] for skip in (0, 1)
            }

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    expected = {text: is_json_object(text) for text in texts}
    struct_expr = parse_json_object(
        "x", "a: array<struct<t: string, f: struct<r: string>>>, b: string"
    )
    assert evaluate(spark, f"{struct_expr} IS NOT NULL", list(texts)) == expected
    assert (
        evaluate(spark, f"{parse_variant_object('x')} IS NOT NULL", list(texts))
        == expected
    )


def test_unquote_csv_strips_one_level_from_fully_quoted_fields_only(spark):
    expected = {'"a""b"': 'a"b', '"""""a"""': '""a"', '""': ""}
    expected |= {text: text for text in ('"', '"a', ' "a"')}
    assert evaluate(spark, unquote_csv("x"), list(expected)) == expected


def test_record_and_field_splitting_respects_quotes_at_any_length(spark):
    long_field = 'a",\n' * 200_000
    csv_text = (
        f'1,"x\r\ny",\r\n\r\n\n"",",", \n"{long_field.replace(chr(34), chr(34) * 2)}"'
    )
    split_expr = f"transform({split_records('x')}, record -> {split_fields('record')})"
    assert evaluate(spark, split_expr, [csv_text])[csv_text] == [
        ["1", "x\r\ny", ""],
        ["", ",", " "],
        [long_field],
    ]


def test_normalize_text_changes_only_case_and_basic_whitespace(spark):
    expected = {
        " Ça \t\r\nVA? ": "ça va?",
        "a b\f": "a b\f",
        "\n": "",
        "НЕТ\tнет": "нет нет",
    }
    assert evaluate(spark, normalize_text("x"), list(expected)) == expected


def test_words_are_runs_of_letters_and_digits(spark):
    text = "Re-FUND_2 été😀請求"
    assert evaluate(spark, words("x"), [text])[text] == [
        "re",
        "fund",
        "2",
        "été",
        "請求",
    ]


def test_quote_literal_round_trips_special_characters(spark):
    text = "it's \\ a \\' \"test\" %_ \n${env:HOME} `"
    assert spark.sql(f"SELECT {quote_literal(text)}").collect()[0][0] == text


def test_epoch_seconds_are_truncated_and_null_when_out_of_range(spark):
    expected = {
        "5.9": 5,
        "-5.9": -5,
        "253402300799.9": 253402300799,
        "253402300800": None,
    }
    expected |= {"-62135596800.9": -62135596800, "-62135596801": None, "1e300": None}
    assert (
        evaluate(spark, truncate_epoch_seconds("double(x)"), list(expected)) == expected
    )


def test_local_time_uses_fixed_utc_offset(spark):
    expected = {
        "2025-01-01T02:00:00.5Z": datetime(2024, 12, 31, 22, 0, 0, 500_000),
        "2025-04-05T16:45:00Z": datetime(2025, 4, 5, 12, 45),
    }
    assert (
        evaluate(spark, to_local_time("timestamp(x)", -4), list(expected)) == expected
    )
    with pytest.raises(ValueError, match="whole number"):
        to_local_time("x", 5.5)


def test_partition_month_clamps_out_of_range_dates(spark):
    expected = {"0001-01-01": date(2000, 1, 1), "2025-03-31": date(2025, 3, 1)}
    expected |= {"9999-01-01": date(2099, 12, 1), None: None}
    assert evaluate(spark, to_partition_month("date(x)"), list(expected)) == expected
