"""Edge-case tests for column expressions. All malformed input is synthetic."""

import math

import pytest

from quotemill.functions.batches import (
    batch_date_at,
    batch_id_at,
    is_batch_name,
    is_batch_id,
)
from quotemill.functions.clock import epoch_hour
from quotemill.functions.numbers import finite, number
from quotemill.operators.records import parse_ticker_records
from quotemill.sources.inbox import validate_dumps
from tests.support import HOUR_MS, assert_same_rows, make_df, parse_utc


def assert_maps(spark, column_ddl: str, expression, expected: dict) -> None:
    input_df = make_df(spark, column_ddl, [(value,) for value in expected])
    assert_same_rows(
        input_df.select("*", expression.alias("result")), list(expected.items())
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_casts_decimal_strings_to_number_or_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    common_cases = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "-2": -2.0,
        "": None,
        "n/a": None,
        "1,5": None,
        None: None,
    }
    non_finite_cases = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
    assert_maps(spark, "text string", number("text"), common_cases | non_finite_cases)
    assert_maps(
        spark,
        "text string",
        finite("text"),
        common_cases | dict.fromkeys(non_finite_cases),
    )


def test_normalizes_negative_zero(spark):
    values = (
        make_df(spark, "text string", [("-0.0",)])
        .select(number("text"), finite("text"))
        .first()
    )
    assert [math.copysign(1, value) for value in values] == [1, 1]


def test_batch_id_and_date_are_truncated_in_utc(spark):
    run_df = make_df(
        spark, "at timestamp", [(parse_utc("2024-02-29T23:59:59.999999"),)]
    )
    assert tuple(run_df.select(batch_id_at("at"), batch_date_at("at")).first()) == (
        "20240229_235959",
        "2024-02-29",
    )


def test_batch_name_validation_matches_in_python_and_spark(spark):
    expected = {"20240301_000000": True, "20240301_000000_test": True}
    expected |= dict.fromkeys(
        ["tmp", "", "20240301_000000\n", "20240301_000000_TEST", "٢٠٢٤٠٣٠١_000000"],
        False,
    )
    assert {name: is_batch_name(name) for name in expected} == expected
    assert_maps(spark, "name string", is_batch_id("name"), expected)


def test_epoch_hour_floors_positive_and_negative_timestamps(spark):
    assert_maps(
        spark,
        "close_time bigint",
        epoch_hour(),
        {-1: -1, 0: 0, HOUR_MS - 1: 0, HOUR_MS: 1, None: None},
    )


def test_dump_validation_reports_first_failed_check(spark):
    expected_statuses = {
        **dict.fromkeys(
            [
                "[{}]",
                ' [{"a": [1]}, {}]',
                "[{}]%",
                "[{}]\n% \r\n",
                '[{"seal": {"x": 1}}]',
            ],
            "accepted",
        ),
        **dict.fromkeys(['[{"a": "5%"}]', "[{}]%\u00a0\x1c"], "accepted"),
        None: "unreadable",
        **dict.fromkeys(
            ["", "%", "[{}", "[{}][{}]", "[{}],[{}]", "[{}]%%", "[{},]", "[{'a': 1}]"],
            "bad_json",
        ),
        **dict.fromkeys(
            ['[{"a": NaN}]', "[{}]]", "<p>", "1 2", " \n", "[{}]% x"], "bad_json"
        ),
        **dict.fromkeys(["null", "{}", "7", '"[{}]"'], "not_array"),
        **dict.fromkeys(["[]", " [\n] "], "empty_array"),
        **dict.fromkeys(
            ["[{}, null]", '["{}"]', "[[{}]]", "[{}, 1]", '[{}, ""]', "[[]]"],
            "bad_element",
        ),
    }
    validated_df = validate_dumps(
        make_df(spark, "payload string", [(payload,) for payload in expected_statuses])
    )
    assert dict(validated_df.select("payload", "status").collect()) == expected_statuses


def test_parsing_preserves_raw_values_and_nulls_type_mismatches(spark):
    payload = """[{"symbol": " a ", "lastPrice": 0.00001230, "count": 12, "Symbol": "x"},
               {"count": "12", "symbol": "b", "lastPrice": null}, {"count": 1.5, "symbol": "c"},
               {"count": {"symbol": "inner"}, "symbol": "d"}, {"count": 99999999999999999999, "symbol": "e"}]"""
    records_df = parse_ticker_records(
        validate_dumps(make_df(spark, "payload string", [(payload,)]))
    )
    assert_same_rows(
        records_df.select("symbol", "last_price", "trade_count"),
        [(" a ", "0.00001230", 12), *((symbol, None, None) for symbol in "bcde")],
    )
