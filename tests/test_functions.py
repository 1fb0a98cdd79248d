"""Tests for column expressions."""

from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from gradeloom.functions.dates import date_to_string, epoch_day, term_index
from gradeloom.functions.ordering import fraction_sort_key
from gradeloom.functions.records import make_record, record_to_json
from gradeloom.functions.text import course_label, normalize_name


def evaluate_expression(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_course_label_normalizes_only_case_and_hyphens(spark):
    rows = [(29, "1000048-B"), (-3, " Ñ-a.b "), (7, ""), (8, None)]
    labels = evaluate_expression(
        spark, course_label(), "course_id long, sia_code string", rows
    )
    assert labels == ["grades_29_1000048_b", "grades_-3_ ñ_a.b ", "grades_7_", None]


def test_normalize_name_normalizes_case_and_whitespace_but_preserves_accents(spark):
    rows = [(" Ana \t\r\n LÍ ",), ("\t",), (None,)]
    assert evaluate_expression(spark, normalize_name("name"), "name string", rows) == [
        "ana lí",
        "",
        None,
    ]


def test_date_to_string_uses_iso_format_and_preserves_nulls(spark):
    rows = [(date(2020, 2, 29),), (date(987, 1, 2),), (None,)]
    assert evaluate_expression(spark, date_to_string("day"), "day date", rows) == [
        "2020-02-29",
        "0987-01-02",
        None,
    ]


def test_epoch_day_rolls_over_at_utc_midnight_before_and_after_epoch(spark):
    datetime_parts = [
        (1969, 12, 31, 23, 59, 59, 999_999),
        (1970, 1, 1),
        (1970, 1, 1, 23, 59),
        (1970, 1, 2),
    ]
    rows = [(datetime(*parts, tzinfo=UTC),) for parts in datetime_parts]
    assert evaluate_expression(spark, epoch_day("at"), "at timestamp", rows) == [
        -1,
        0,
        0,
        1,
    ]


def test_term_index_increments_by_one_for_consecutive_terms(spark):
    first, *rest = evaluate_expression(
        spark, term_index(), "year int, semester int", [(2021, 1), (2021, 2), (2022, 1)]
    )
    assert rest == [first + 1, first + 2]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large_int = 2**62
    fractions = [
        (large_int - 1, large_int),
        (1, 3),
        (large_int - 2, large_int - 1),
        (0, 5),
        (2, 6),
        (large_int, large_int - 1),
        (1, 1),
    ]
    sort_keys = dict(
        zip(
            fractions,
            evaluate_expression(
                spark, fraction_sort_key("n", "d"), "n long, d long", fractions
            ),
        )
    )
    assert sorted(fractions, key=sort_keys.get) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
    assert sort_keys[1, 3] == sort_keys[2, 6]


def test_record_to_json_preserves_field_order_nulls_and_accents(spark):
    json_col = record_to_json(
        make_record("inner.*", name=F.lit('Cálculo "I"'), grade=F.lit(4.0))
    )
    [json_text] = evaluate_expression(
        spark, json_col, "inner struct<z: int, a: int>", [((1, None),)]
    )
    assert json_text == '{"z":1,"a":null,"name":"Cálculo \\"I\\"","grade":4.0}'
