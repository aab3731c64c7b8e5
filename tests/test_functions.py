"""Test column expressions against plain Python. All malformed input is synthetic."""

import csv
import hashlib
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from staycast.functions import hashing, text
from staycast.functions.csv import split_fields
from staycast.functions.numbers import correlation, finite
from staycast.operators.relational import create_small_df


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [{"v": value} for value in values], f"v {data_type}")
    return [row[0] for row in df.select(column_fn(col("v"))).collect()]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            text.parse_integer,
            {
                "007": 7,
                "\u3000+12\t": 12,
                "-9223372036854775808": -(2**63),
                "0" * 30 + "1": 1,
            },
            [
                "7.0",
                "７",
                "9223372036854775808",
                "1 2",
                "+",
                "",
                "\x1c1",
                "\u200b1",
                None,
            ],
        ),
        (
            text.parse_decimal,
            {"3.5": 3.5, "-.5": -0.5, "3.": 3.0, "\xa01E2\n": 100.0},
            [
                "NaN",
                "Infinity",
                "1e999",
                "3,5",
                "3.5d",
                "0x1p3",
                ".",
                "e5",
                "３.５",
                None,
            ],
        ),
        (text.parse_label, {"0": 0, " 1 ": 1}, ["01", "+1", "2", "Y", "1.0", None]),
    ],
)
def test_parsers_accept_only_plain_ascii_numbers(spark, parse, readable, unreadable):
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert apply(spark, parse, [*readable, *unreadable]) == expected


def test_trimming_and_parsing_strip_same_whitespace_characters(spark):
    padded = [
        f"{chr(code)}7{chr(code)}"
        for code in range(1, 0x3100)
        if not chr(code).isdigit()
    ]
    results = apply(
        spark, lambda v: struct(text.clean_text(v), text.parse_integer(v)), padded
    )
    trimmed = {
        value[0] for value, (cleaned, _) in zip(padded, results) if cleaned == "7"
    }
    parsed = {value[0] for value, (_, number) in zip(padded, results) if number == 7}
    assert trimmed == parsed == set(text.WHITESPACE)


def test_folder_names_are_path_safe_and_unique_ignoring_case(spark):
    codes = [
        "A01",
        "a01",
        "A01 ",
        "007",
        "7",
        "",
        None,
        "NONE",
        "none",
        "北02",
        "../x",
        "A" * 400,
    ]
    names = apply(spark, text.folder_name, codes)
    assert len({name.lower() for name in names}) == len(codes)
    assert all(name.isascii() and name.replace("~", "").isalnum() for name in names)
    assert max(map(len, names)) < 50 and names[0] == "A01"


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a," 廠\\'), min_size=1, max_size=5), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_rejects_malformed_quoting_and_parses_long_lines(spark):
    line = '"' + 'a"",' * 100_000 + '"' + ",b" * 50_000
    *invalid, fields = apply(
        spark, split_fields, ['a,"b', 'a"b', '"a"b', ' "a"', line + ',"', line]
    )
    assert invalid == [None] * 5
    assert fields == ['a",' * 100_000, *["b"] * 50_000]


def test_folds_and_noise_labels_match_hashlib_md5(spark):
    def md5_word(value, index):
        return int(
            hashlib.md5(value.encode()).hexdigest()[8 * index : 8 * index + 8], 16
        )

    ids = [-5, 2**62, *range(200)]
    assert apply(spark, hashing.fold_of, ids, "bigint") == [
        md5_word(str(i), 0) % 5 for i in ids
    ]
    noise_labels = apply(
        spark, lambda v: hashing.noise_label(v, lit(2020)), ids, "bigint"
    )
    assert noise_labels == [int(md5_word(f"{i}:2020", 1) % 100 < 10) for i in ids]


def test_non_finite_values_become_null(spark):
    values = [1.5, -1.7e308, math.nan, math.inf, -math.inf, None]
    assert apply(spark, finite, values, "double") == [
        1.5,
        -1.7e308,
        None,
        None,
        None,
        None,
    ]


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("constant", lit(0.1))
    assert df.agg(correlation("id", "constant")).first()[0] is None
