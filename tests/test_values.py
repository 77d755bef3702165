"""Test parsing and normalization of raw field values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import retail, values
from tillhouse.schemas import DOUBLE, STRING, columns


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, inputs, data_type=STRING):
        input_df = create_df(
            session, columns(cell=data_type), [{"cell": value} for value in inputs]
        )
        return dict(
            input_df.repartition(1).select("cell", expression(F.col("cell"))).collect()
        )

    return evaluate_expression


def test_parses_amounts_from_strings(evaluate):
    valid = {
        "1": "1",
        " -1.50  ": "-1.5",
        "+.5": "0.5",
        "5.": "5",
        "1.899E+01": "18.99",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0.000049999999999999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
        "0" * 60 + "7": "7",
        "0e50": "0",
        "1e-999999999": "0",
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1 1",
        "1.2.3",
        "7.5-",
        "(4.00)",
        "$1",
        "1,299.00",
        "1e",
    ]
    invalid += ["NaN", "Infinity", "1d", "\t1", "1\n", "١"]
    invalid += ["99999999999999.99995", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert evaluate(values.text_amount, expected) == expected


def test_parses_double_using_shortest_decimal_representation(evaluate):
    expected = {
        1.00005: Decimal("1.0001"),
        1 / 3: Decimal("0.3333"),
        1e14: None,
        math.inf: None,
    }
    field = columns(cell=DOUBLE)["cell"]
    assert evaluate(lambda _: values.parse_amount(field), expected, DOUBLE) == expected


def test_validates_int_fields(evaluate):
    valid = ["0", " +7 ", "007", "2147483647", "-2147483648"]
    invalid = [" ", "1.5", "1.0", "1e2", "2147483648", "0x1F", "\t1", "1 1", "+"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(values.is_int, expected) == expected


def test_validates_double_fields(evaluate):
    valid = ["1", " -1.5e3 ", ".5", "1e999", "NaN", "nan", "Infinity", "-INFINITY"]
    invalid = [" ", "1d", "1f", "inf", "0x1p3", "1,5", "e5"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(values.is_double, expected) == expected


def test_parses_date_from_transaction_timestamp(evaluate):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    expected = {"2024-02-29 23:59:59": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(values.date_of_time, expected) == expected


def test_label_key_normalizes_only_case_and_ascii_spaces(evaluate):
    expected = {
        "  CRÈME   Clog ": "crème clog",
        "a\t b\N{NO-BREAK SPACE}": "a\t b\xa0",
        " ": "",
    }
    assert evaluate(retail.label_key, expected) == expected


def test_bare_sku_trims_spaces_then_strips_leading_zeros(evaluate):
    expected = {" 0070 ": "70", "0 7": " 7", "000": ""}
    assert evaluate(retail.bare_sku, expected) == expected
