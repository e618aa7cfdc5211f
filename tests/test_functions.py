"""Tests for the standardization rules and CSV line parsing expressions."""

import csv
import io
import math

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from wattlake.functions import csv_text
from wattlake.functions.numbers import line_total, parse_float
from wattlake.functions.rules import BASE_RULES, STAGING_RULES
from wattlake.functions.text import fold_name, folded_words
from wattlake.operators.frames import literal_frame
from wattlake.operators.standardize import standardize


def apply_to_texts(spark, function, texts) -> dict:
    df = literal_frame(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


def test_parse_float_rounds_to_nearest_float(spark):
    expected = {
        "12": 12,
        " 12.5 ": 12.5,
        "-1e3": -1000,
        "+.5": 0.5,
        "007": 7,
        "16777217": 2**24,
    }
    expected |= {"Infinity": math.inf, "-Infinity": -math.inf, "1e39": math.inf}
    assert apply_to_texts(spark, parse_float, expected) == expected
    assert math.isnan(apply_to_texts(spark, parse_float, ["NaN"])["NaN"])


def test_parse_float_returns_null_for_invalid_input(spark):
    texts = [
        "1,5",
        "$4",
        "12 kWh",
        "12f",
        "12d",
        "0x1p3",
        "1_000",
        "inf",
        "1e",
        "-",
        "",
        " ",
        None,
    ]
    assert set(apply_to_texts(spark, parse_float, texts).values()) == {None}


def test_id_rule_removes_only_hyphens(spark):
    ids = {"1-2-3": "123", "007": "007", "9.1-2 ": "9.12 ", "-": "", None: None}
    assert apply_to_texts(spark, STAGING_RULES["identificacion"], ids) == ids


def test_line_total_uses_float32_precision(spark):
    df = literal_frame(
        spark, [(4097, 4097), (1, None)], "cantidad_comprada float, precio float"
    )
    assert [total for (total,) in df.select(line_total()).collect()] == [
        16785408.0,
        None,
    ]


def test_rules_apply_only_to_exact_column_name_matches(spark):
    columns = [
        "Precio",
        "precio",
        "a.b",
        "tipo_documento",
        "tipo_identificacion",
        "tipo_energia",
    ]
    df = spark.createDataFrame([("1", "2", "x", "cc", "nit", "EÓLICA ")], columns)
    assert standardize(df).columns == columns
    assert standardize(df).first() == ("1", 2.0, "x", "CC", "NIT", "eólica ")
    assert standardize(df, BASE_RULES).first().tipo_identificacion == "nit"


@given(
    st.lists(st.tuples(*[st.none() | st.text("aÉ-1. ", max_size=5)] * 3), max_size=20)
)
def test_standardize_preserves_row_count_and_is_idempotent(spark, rows):
    schema = "identificacion string, tipo_energia string, precio string"
    standardized_df = standardize(literal_frame(spark, rows, schema))
    assert len(standardized_df.collect()) == len(rows)
    assert standardize(standardized_df).collect() == standardized_df.collect()


def test_name_normalization_ignores_accent_encoding(spark):
    spellings = ["Peña Güé, S.A.", "PEÑA  GÜÉ SA", "pena-gue sa"]
    assert set(apply_to_texts(spark, fold_name, spellings).values()) == {"penaguesa"}
    assert (
        list(apply_to_texts(spark, folded_words, spellings).values())
        == [["pena", "gue", "sa"]] * 3
    )


@given(
    st.lists(
        st.lists(st.text('a,"\\ é🌞', max_size=6), min_size=1, max_size=5), max_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_python_csv(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    expected = {to_csv_line(record): record for record in records}
    assert apply_to_texts(spark, csv_text.header_names, expected) == expected


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines, deliberately malformed for this test.
    lines = ['"open', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a""', 'a,"']
    assert set(apply_to_texts(spark, csv_text.split_fields, lines).values()) == {None}


def test_very_long_lines_are_split_without_recursion(spark):
    field_counts = {'"' + 'a""' * 100_000 + '",b': 2, '"a",' * 50_000: 50_001}
    assert (
        apply_to_texts(
            spark, lambda line: size(csv_text.split_fields(line)), field_counts
        )
        == field_counts
    )
