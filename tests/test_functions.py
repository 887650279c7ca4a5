import csv
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.codes import (
    build_county_key,
    type_code_to_measure,
    label_to_type_code,
    zero_pad,
)
from tallyhouse.functions.dates import parse_header_date, time_literal
from tallyhouse.functions.delimited import has_malformed_quotes_sql, split_fields_sql
from tallyhouse.functions.numbers import parse_integer, parse_whole_number
from tallyhouse.functions.text import clean_county_name, strip_label, title_case
from tests.support import create_df, collect_rows


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, expected):
        input_df = create_df(spark, "text string", [(text,) for text in expected])
        assert (
            dict(collect_rows(input_df.select("text", expression.alias("result"))))
            == expected
        )

    return assert_expression_results


def random_texts(alphabet, count=2000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(count)]


def test_title_case_matches_python(check):
    alphabet = "aZéÑßªłŐ3'-._ \t\n\xa0\N{EM SPACE}\N{LATIN SMALL LETTER DZ WITH CARON}\N{HIRAGANA LETTER A}"
    check(
        title_case("text"),
        {text: text.strip().title() for text in random_texts(alphabet)}
        | {"": "", None: None},
    )


def test_label_and_suffix_stripping_is_case_sensitive(check):
    check(
        strip_label("text", "Region"),
        {"far WEST Region 2": "Far West", "no region": "No Region", "Region": ""},
    )
    check(
        clean_county_name("text"),
        {
            "Parish County": "Parish",
            "McKay Parish": "Mckay",
            "TriCountyan": "Tri",
            "a county": "A County",
            None: None,
        },
    )


def test_codes_are_zero_padded_without_truncation(check):
    check(
        zero_pad("text"),
        {
            "1001": "01001",
            "123456": "123456",
            " 1": "000 1",
            "": "00000",
            None: "00000",
        },
    )
    check(build_county_key("text", F.lit("001")), {"24": "24001", None: None})


def test_label_and_type_code_mappings_require_exact_match(check):
    check(
        label_to_type_code("text"),
        {"cases": "c", "deaths": "d", "Cases": None, None: None},
    )
    check(
        type_code_to_measure("text"),
        {"c": "cases", "d": "deaths", "C": None, None: None},
    )


def test_header_date_parsing(check):
    valid_dates = dict.fromkeys(
        ["2/9/20", "02/09/2020", "2020-02-09", "2020-2-9"], date(2020, 2, 9)
    )
    invalid_dates = [
        "2/30/20",
        "13/1/20",
        " 2/9/20",
        "2/9/20\n",
        "2/9/202",
        "2020",
        "2020-02-09T00",
        "1/1/0000",
        "",
        None,
    ]
    check(
        parse_header_date("text"),
        valid_dates | {"1/1/99": date(2099, 1, 1)} | dict.fromkeys(invalid_dates),
    )


def test_number_parsing(check):
    invalid_numbers = dict.fromkeys(
        ["7.5", " 7", "1e3", "1,000", "-", "pending", "9" * 20, "", None]
    )
    check(
        parse_integer("text"),
        {"007": 7, "-7": -7, "+7": 7, "7.0": None} | invalid_numbers,
    )
    check(
        parse_whole_number("text"),
        {"7.0": 7, "-70.00": -70, f"{2**53 + 1}.0": 2**53 + 1} | invalid_numbers,
    )


def test_field_splitting_matches_csv_module(check):
    def is_malformed(line):
        try:
            return not next(csv.reader([line], strict=True))
        except csv.Error:
            return True

    lines = random_texts('a,,"" \\$')
    check(
        F.expr(split_fields_sql("text")),
        {line: next(csv.reader([line])) for line in lines},
    )
    check(
        F.expr(has_malformed_quotes_sql("text")),
        {line: is_malformed(line) for line in lines},
    )


def test_time_literal_normalizes_to_utc(check):
    check(
        time_literal(datetime(2021, 3, 14, 2, 30)), {"": datetime(2021, 3, 14, 2, 30)}
    )
    check(
        time_literal(datetime(2021, 7, 1, tzinfo=timezone(timedelta(hours=2)))),
        {"": datetime(2021, 6, 30, 22)},
    )
