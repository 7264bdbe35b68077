"""Tests for string and JSON parsing. All malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from martkit.functions import documents, parsing
from martkit.sources.schemas import create_literal_df
from tests.support import evaluate

CASES = {
    "integer": (
        lambda: parsing.parse_integer("x"),
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "9" * 19: None,
            "-1": None,
            " 1": None,
            "1\n": None,
        },
    ),
    "amount": (
        lambda: parsing.parse_amount("x"),
        {
            "81,250.99": 81250,
            "-5.9": -5,
            "1.": None,
            ".5": None,
            "90k": None,
            "1e3": None,
        },
    ),
    "boolean": (
        lambda: parsing.parse_boolean("x"),
        {"TRUE": True, "False": False, "yes": None, "1": None, "true ": None},
    ),
    "date": (
        lambda: parsing.parse_date("x", [parsing.ISO_DATE, parsing.US_DATE]),
        {
            "2024-02-29": date(2024, 2, 29),
            "03/04/2024": date(2024, 3, 4),
            "2023-02-29": None,
            "2024-1-5": None,
            "0000-01-01": None,
            "13/01/2024": None,
        },
    ),
    "csv": (
        lambda: parsing.split_csv_line("x", 3),
        {
            'a,"b, ""c""",': ["a", 'b, "c"', ""],
            ",,": ["", "", ""],
            f'1,2,"{"x" * 50_000}"': ["1", "2", "x" * 50_000],
            "a,b": None,
            "a,b,c,d": None,
            'a,b,"cut off': None,
            'a,b"c,d': None,
        },
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_parsers_accept_only_exact_format(spark, kind):
    parse, cases = CASES[kind]
    assert evaluate(spark, parse(), [*cases, None]) == [*cases.values(), None]


def parse_documents(spark, json_strings):
    df = create_literal_df(spark, [(text,) for text in json_strings], "text string")
    return documents.with_parsed_json(df, "text", "doc")


def test_json_parsing_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {"a": null} ', '{"a": 1, "a": {"b": 2, "b": 3}}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{'a': 1}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid.append('{"id": 2},"end of document"] junk')
    parsed_rows = (
        parse_documents(spark, valid + invalid)
        .where("doc IS NOT NULL")
        .select("text")
        .collect()
    )
    assert {row.text for row in parsed_rows} == set(valid)


def test_set_json_field_preserves_raw_text_of_other_fields(spark):
    long_decimal = f"0.{'1' * 44}"
    cases = {
        " { } ": '{"seen":true}',
        f'{{"a": 1e400, "seen": 1, "b": {long_decimal}}}': f'{{"a":1e400,"b":{long_decimal},"seen":true}}',
        r'{"s\u0065en": [1, {"x": 2}], "seen": null}': '{"seen":true}',
        r'{"a": {"seen": "}, \"x\\"}}': r'{"a":{"seen":"}, \"x\\"},"seen":true}',
    }
    updated_json = documents.set_json_field(col("x"), "seen", True)
    assert evaluate(spark, updated_json, list(cases)) == list(cases.values())


def test_json_values_are_not_coerced_between_types(spark):
    values = ["5", '"5"', "5.0", str(2**63), "true", '"TRUE"', "null"]
    value_col = col("doc")["a"]
    extractors = (
        documents.json_integer,
        documents.json_string,
        documents.integer_or_digits,
        documents.boolean_or_word,
    )
    df = parse_documents(spark, [f'{{"a": {text}}}' for text in values])
    assert df.select(*(extract(value_col) for extract in extractors)).collect() == [
        (5, None, 5, None),
        (None, "5", 5, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, True),
        (None, "TRUE", None, True),
        (None, None, None, None),
    ]
