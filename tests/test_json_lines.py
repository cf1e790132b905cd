"""Tests comparing JSON Lines parsing with Python's JSON parser on synthetic and fuzzed input."""

import json
import random

import pytest
from pyspark.sql.functions import col

from shoptrail.schema import REQUIRED_FIELDS
from shoptrail.sources.json_lines import classify_lines, line_outline, with_members
from tests.support import assert_rows, create_dataframe, make_raw_record, collect_rows

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
VALID_LINE = json.dumps(make_raw_record(quantity=2, price=12.5))
EDGE_CASE_LINES = [
    "",
    " \t",
    "null",
    "503",
    "[]",
    f"[{VALID_LINE}]",
    f"{VALID_LINE} trailing",
    f"{VALID_LINE}{VALID_LINE}",
    f"{VALID_LINE},{VALID_LINE}",
    f"{VALID_LINE}]",
    f"{VALID_LINE},{VALID_LINE}]",
    f"{VALID_LINE},null] junk",
    f"[{VALID_LINE},{VALID_LINE}]",
    "\f",
    f"  {VALID_LINE}\r",
    VALID_LINE.replace('"', "'"),
    VALID_LINE.replace("12.5", "NaN"),
    VALID_LINE.replace("12.5", "012.5"),
    VALID_LINE.replace("12.5", "1e3"),
    VALID_LINE.replace('"user_id"', '"User_Id"'),
    VALID_LINE.replace('"user_id"', '"user\\u005fid"'),
    VALID_LINE[:-1] + ', "user_id": null, "price": "free"}',
    json.dumps(
        make_raw_record(tags=["a: ", "b"], device={"user_id": None}),
        separators=(",", ":"),
    ),
    json.dumps(
        {'a": "b': ": ", ": ": 'x": "y', '"price': 12.5, "": 10**30, "back\\": "s"}
    ),
]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _classify_line(line: str) -> str:
    record = _parse_json_object(line)
    if record is None:
        return "malformed" if line.strip() else "blank"
    missing = [field for field in REQUIRED_FIELDS if record.get(field) is None]
    return f"missing_{missing[0]}" if missing else "kept"


def _corrupt_line(rng: random.Random, line: str) -> str:
    position = rng.randrange(len(line) + 1)
    inserted = rng.choice(
        ["", '"', "\\", ":", ",", "}", "{", "0", ".", " ", "\t", '": "x']
    )
    return line[:position] + inserted + line[position + rng.choice([0, 1, 3]) :]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    truncated_lines = [VALID_LINE[:length] for length in range(len(VALID_LINE) + 1)]
    return [
        *EDGE_CASE_LINES,
        *truncated_lines,
        *[
            _corrupt_line(rng, line)
            for line in [VALID_LINE, *EDGE_CASE_LINES[-3:]] * 500
        ],
    ]


@pytest.fixture
def lines(spark, texts):
    return create_dataframe(spark, [(text,) for text in texts], "raw_line string")


def test_line_classification_matches_python_parser(lines, texts):
    classified_df = classify_lines(lines).select("raw_line", "verdict")
    assert_rows(classified_df, [(text, _classify_line(text)) for text in texts])


@pytest.mark.parametrize("parsed", [lambda: col("raw_line"), line_outline])
def test_extracts_keys_and_types_from_raw_line_and_outline(lines, parsed):
    members_df = with_members(lines.select(col("raw_line").alias("text"), parsed()))
    for text, members in collect_rows(members_df.select("text", "members")):
        record = _parse_json_object(text)
        assert (members is None) == (record is None), text
        expected = [
            (key, JSON_TYPES[type(value)]) for key, value in (record or {}).items()
        ]
        assert sorted((m["field"], m["json_type"]) for m in members or []) == sorted(
            expected
        ), text


def test_lines_differing_only_in_values_have_same_outline(spark):
    rows = [
        (json.dumps(make_raw_record(n, user_id=f"u_{n}", price=n + 0.99)),)
        for n in range(1, 50)
    ]
    assert (
        create_dataframe(spark, rows, "raw_line string")
        .select(line_outline())
        .distinct()
        .count()
        == 1
    )


def test_non_string_values_are_read_as_json_text(spark):
    line = json.dumps(
        make_raw_record(
            user_id=True, session_id=16000009, quantity=3, price=12.5, category="é"
        )
    )
    parsed_df = classify_lines(
        create_dataframe(spark, [(line,)], "raw_line string")
    ).select("record.*")
    assert_rows(
        parsed_df.select(
            "user_id", "session_id", "quantity", "price", "category", "search_query"
        ),
        [("true", "16000009", "3", "12.5", "é", None)],
    )


def test_preserves_number_formatting_in_scalar_and_nested_values(spark):
    numbers = [*"1.50 1e3 1E+3 12345678.5 -0 -0.0 0.0001 0.10 1e999".split(), "9" * 30]
    numbers += [
        f"{integer_part}.{fraction}"
        for integer_part in (0, 7, 9999999)
        for fraction in "0 00 07 29".split()
    ]
    values = [*numbers, "[1.50,2,3e0]", '{"a":1.50,"b":"2.50"}']
    query = 'a "b": 1.50, c'
    line_template = json.dumps(
        make_raw_record(search_query=query, session_id=0)
    ).replace(": 0,", ": %s ,")
    classified_df = classify_lines(
        create_dataframe(
            spark, [(line_template % value,) for value in values], "raw_line string"
        )
    )
    actual_df = classified_df.select("record.session_id", "record.search_query")
    assert_rows(actual_df, [(value, query) for value in values])


def test_parses_very_long_line_without_truncation(spark):
    query = 'long "text" ' * 100_000
    line = json.dumps(make_raw_record(search_query=query, product_id=1e20))
    lines_df = create_dataframe(spark, [(line,)], "raw_line string")
    assert classify_lines(lines_df).first()["record"]["search_query"] == query
    assert len(with_members(lines_df.select(line_outline())).first()["members"]) == 6
