import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from hazeline.functions import calendar, text
from hazeline.functions.numbers import rounded, rounded_sql
from hazeline.study import Study


def evaluate(spark, expression, values, data_type="string") -> dict:
    """Evaluate the expression on column `x` and return a mapping of input values to results."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    return dict(
        spark.createDataFrame(list(zip(values)), f"x {data_type}")
        .select("x", column)
        .collect()
    )


@pytest.mark.parametrize("build", [rounded, rounded_sql])
def test_halves_are_rounded_away_from_zero(spark, build):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        2.6749999999: 2.68,
        2.67499: 2.67,
        1e300: 1e300,
        None: None,
    }
    results = evaluate(spark, build("x", 2), [*cases, -0.001], "double")
    assert math.copysign(1, results.pop(-0.001)) == 1
    assert results == cases


def test_trimmed_matches_python_strip(spark):
    values = [
        "",
        " ",
        "a",
        " a b ",
        "\t\r\na\n\nb\x0b\x1f",
        "\u00a0\u3000é\u2028",
        "a" + " " * 50_000 + "b ",
        "😷 ",
    ]
    assert evaluate(spark, text.trimmed("x"), values) == {
        value: value.strip() for value in values
    }


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {
        "7.": 7,
        "+18": 18,
        "2.5e1": 25,
        "-.5": -0.5,
        "\u00a03\t": 3,
        "1" + "0" * 20: 1e20,
    }
    invalid = [
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "9" * 400,
        "3,5",
        "1 2",
        "1_0",
        "٣",
        None,
    ]
    assert evaluate(
        spark, text.parse_decimal("x"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_stage_accepts_only_integers_from_zero_to_four(spark):
    cases = {
        "0": 0,
        "-0": 0,
        "2.0": 2,
        " 4 ": 4,
        "2.5": None,
        "5": None,
        "-1": None,
        "nan": None,
        "": None,
    }
    assert evaluate(spark, text.parse_stage("x"), cases) == cases


def test_parse_timestamp_date_requires_exact_date_or_datetime_format(spark):
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29\t", "2024-02-29 23:59:59"], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        "2024-02-29 24:00:00",
        "2024-02-29T01:00:00",
        "0000-01-01",
        "",
    ]
    assert evaluate(
        spark, text.parse_timestamp_date("x"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_allows_missing_leading_zeros(spark):
    invalid = ["05-01-2030", "2030-13-01", " 2030-01-05", "2030-01-05\n", "2030-01"]
    valid = dict.fromkeys(["2030-1-5", "2030-01-05"], date(2030, 1, 5))
    assert evaluate(
        spark, text.parse_date("x"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_season_label_spans_year_boundary(spark):
    cases = {
        date(2008, 10, 1): "2008-09",
        date(2000, 2, 29): "1999-00",
        date(2023, 3, 1): None,
        date(2023, 9, 30): None,
    }
    assert evaluate(spark, calendar.season_label("x"), cases, "date") == cases


def test_parse_season_year_returns_null_for_malformed_labels(spark):
    cases = {
        "2022-23": 2022,
        "2099-00": 2099,
        "2022-24": None,
        "2022": None,
        " 202-03": None,
        "winter": None,
    }
    assert evaluate(spark, calendar.parse_season_year("x"), cases) == cases


def test_study_includes_only_seasons_starting_in_its_date_range():
    study = Study.from_json('{"first_day": "2023-11-01", "last_day": "2025-09-30"}')
    assert [(season.label, season.last_day) for season in study.seasons] == [
        ("2024-25", date(2025, 2, 28))
    ]
    assert Study.from_json(study.to_json()) == study
    assert (Study().n_days, Study().n_off_season_days) == (730, 428)
    with pytest.raises(ValueError):
        Study(first_day=date(2030, 1, 1))
