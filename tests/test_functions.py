"""Tests for money, JSON, XML and time expressions, and registered SQL functions."""

from datetime import datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from changeloom.functions.json import is_present, cast_variant, with_parsed_json
from changeloom.functions.money import format_money, line_total, net_pay
from changeloom.functions.sql import summarize_number_series, register_functions
from changeloom.functions.time import seconds_between, year_month
from changeloom.functions.xml import element, text_element
from changeloom.schema import DATE, FLAG, ID, INT, MONEY, TEXT, TIME
from tests.builders import make_df, collect_sorted_rows

# JSON literals and their expected parsed values, by type. The invalid values are synthetic.
PARSE_CASES = {
    ID: {
        "7": 7,
        '"-7"': -7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "7.5": None,
        '" 7"': None,
        '"n/a"': None,
        "true": None,
    },
    INT: {"2147483647": 2**31 - 1, "2147483648": None},
    MONEY: {
        "99999999999999.9999": Decimal("99999999999999.9999"),
        '"1.5"': Decimal("1.5"),
        "1e2": Decimal(100),
        "100000000000000": None,
        '"1,000"': None,
        "true": None,
        "[1]": None,
    },
    TEXT: {'"a\\u00e9\\n "': "aé\n ", '""': "", "7": None, "{}": None, "null": None},
    FLAG: {"false": False, '"true"': None, "1": None},
    DATE: {
        '"2024-02-29"': datetime(2024, 2, 29).date(),
        '"2025-02-29"': None,
        '"2025-2-1"': None,
    },
    TIME: {
        '"2025-09-28T02:30:00.250"': datetime(2025, 9, 28, 2, 30, 0, 250_000),
        '"2025-09-28"': None,
        '"2025-09-28T25:00:00.000"': None,
    },
}


def test_format_money_rounds_half_away_from_zero(spark):
    expected_by_amount = {
        "9750": "$9,750.00",
        "0.125": "$0.13",
        "-0.495": "$-0.50",
        "-0.0049": "$0.00",
        "99999999999999.9999": "$100,000,000,000,000.00",
    }
    amounts_df = make_df(
        spark,
        [[Decimal(amount)] for amount in expected_by_amount] + [[None]],
        f"amount {MONEY}",
    )
    actual = [row[0] for row in amounts_df.select(format_money("amount")).collect()]
    assert actual == [*expected_by_amount.values(), None]


def test_computed_columns_fill_only_nulls(spark):
    ddl = f"quantity int, unit_price {MONEY}, line_total {MONEY}"
    lines_df = make_df(spark, [(3, 2, None), (3, 2, 5)], ddl)
    assert collect_sorted_rows(lines_df.select(line_total())) == [(5,), (6,)]

    rows = [(Decimal("-0.0125"), None), (100, 1)]
    payroll_df = make_df(spark, rows, f"gross_pay {MONEY}, net_pay {MONEY}")
    assert collect_sorted_rows(payroll_df.select(net_pay())) == [
        (Decimal("-0.0115"),),
        (1,),
    ]


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_cast_variant_accepts_only_values_valid_for_target_type(spark, kind):
    json_df = make_df(
        spark,
        [(v, f'{{"A":{v}}}') for v in PARSE_CASES[kind]],
        "value string, text string",
    )
    parsed_df = with_parsed_json(json_df, "text", "struct<A: variant>", "json")
    assert (
        dict(collect_sorted_rows(parsed_df, "value", cast_variant("json.A", kind)))
        == PARSE_CASES[kind]
    )


def test_is_present_requires_well_formed_object_with_exact_key(spark):
    matching = ['{"A":1}', ' {"B":{"A":2}, "A":"n/a"}\n']
    # Deliberately malformed JSON, or JSON without a non-null top-level "A" field.
    non_matching = [
        '{"A":1',
        '{"A":1}}',
        '{"A":1},2',
        '{"A":1}]',
        '[{"A":1}]',
        "{'A':1}",
        "",
        "7",
    ]
    non_matching += ['{"a":1}', '{"A":null}', '{"B":{"A":1}}']
    json_df = make_df(
        spark, [[text] for text in matching + non_matching], "text string"
    )
    matched_df = with_parsed_json(json_df, "text", "struct<A: variant>", "json").filter(
        is_present("json.A")
    )
    assert {text for (text,) in collect_sorted_rows(matched_df, "text")} == set(
        matching
    )


def test_xml_text_round_trips(spark):
    text = ' <a href="x">&amp;</a>\t\'é\n '
    xml_expr = element("Outer", element("Id", "7"), text_element("Text", "text"))
    (xml,) = make_df(spark, [[text]], "text string").selectExpr(xml_expr).first()
    assert xml.startswith('<Outer><Id>7</Id><Text> &lt;a href="x"&gt;&amp;amp;')
    assert ElementTree.fromstring(xml).findtext("Text") == text


def test_time_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    intervals = [
        (datetime(2025, 4, 6, 1), datetime(2025, 4, 6, 4)),
        (datetime(2025, 1, 31, 23, 59, 59, 1), datetime(2025, 1, 31, 23, 59, 59)),
    ]
    intervals_df = make_df(spark, intervals, f"a {TIME}, b {TIME}")
    actual = collect_sorted_rows(
        intervals_df.select(year_month("a"), seconds_between("a", "b"))
    )
    assert actual == [("2025-01", -1), ("2025-04", 3 * 3600)]


def test_sql_functions(spark):
    register_functions(make_df(spark, [[1], [1], [2]], "order_id bigint"))
    scalars_df = spark.sql(
        "SELECT format_money(9750), order_line_count(1), order_line_count(3)"
    )
    assert collect_sorted_rows(scalars_df) == [("$9,750.00", 2, 0)]
    assert collect_sorted_rows(spark.sql("SELECT * FROM order_line_counts(2)")) == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("length", "expected"),
    [
        (10, (10, 55)),
        (0, (0, 0)),
        (None, (1000, 500_500)),
        (10**4, (10**4, 50_005_000)),
    ],
)
def test_number_series(spark, length, expected):
    assert collect_sorted_rows(summarize_number_series(spark, length)) == [expected]
