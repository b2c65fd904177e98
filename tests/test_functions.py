"""Edge-case tests for column functions. All inputs are synthetic, and many are intentionally malformed."""

import random
import re
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, struct, to_json
from pyspark.sql.types import DoubleType

from drawlake.functions import times
from drawlake.functions.csvcells import header_names, split_cells
from drawlake.functions.documents import (
    prune_schema,
    parse_object,
    parse_verbatim,
    shape,
)
from drawlake.functions.geo import great_circle_km
from drawlake.functions.logfields import full_value, decode_log_line, short_value
from drawlake.functions.text import decode_utf8, flag, whole_number


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against a dict of inputs and expected outputs."""

    def assert_cases(func, cases, dtype="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {dtype}")
        results = [row[0] for row in df.select(func(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_invalid_bytes_become_replacement_characters(check):
    check(decode_utf8, {b"a\xffb": "a�b", "雾".encode(): "雾", None: None}, "binary")


def test_integers_and_booleans_are_parsed_strictly(check):
    check(
        whole_number,
        {
            "-07": -7,
            "+7": None,
            " 7": None,
            "7\n": None,
            "7.0": None,
            "9223372036854775808": None,
        },
    )
    check(flag, {"TRUE": True, "false": False, "1": None, " true": None, None: None})


def test_epoch_millis_parse_to_utc_date_or_null(check):
    check(
        lambda text: times.to_local_date(times.from_epoch_millis(text)),
        {
            "1704153599999": date(2024, 1, 1),
            "1704153600000": date(2024, 1, 2),
            "9" * 14: date(5138, 11, 16),
            "9" * 15: None,
            "9" * 30: None,
            "n/a": None,
            "": None,
        },
    )


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Singapore"])
def test_to_local_date_applies_time_zone(check, zone):
    before = datetime(2024, 1, 1, 15, 59, tzinfo=UTC)
    after = datetime(2024, 1, 1, 16, tzinfo=UTC)
    check(
        lambda ts: times.to_local_date(ts, zone),
        {before: date(2024, 1, 1), after: date(2024, 1, 2)},
        "timestamp",
    )


def test_written_date_ignores_offset_but_from_iso_instant_applies_it(check):
    text = "2024-01-02T01:00:00+08:00"
    check(
        times.written_date,
        {text: date(2024, 1, 2), "2024-02-30": None, "02/01/2024": None, "": None},
    )
    check(
        lambda value: times.to_local_date(times.from_iso_instant(value)),
        {
            text: date(2024, 1, 1),
            "2024-01-02T01:00:00": None,
            "2024-01-02T25:00:00Z": None,
        },
    )


def test_type_mismatch_nulls_field_but_malformed_json_nulls_object(check):
    schema = shape("a", b=shape("c"), n=DoubleType())
    check(
        lambda text: to_json(parse_object(text, schema)),
        {
            '{"a":"x","n":"1.5","b":7}': '{"a":"x"}',
            '{"a":[1],"n":"NaN"}': '{"a":"[1]"}',
            '{"A":"x"}': "{}",
            '{"a":"x","b":{"c":oops}}': None,
            '{"a":"x"': None,
            '[{"a":"x"}]': None,
            "null": None,
            "": None,
        },
    )


def test_prune_schema_preserves_field_order():
    schema = shape("a", "z", b=shape("c", "d"), e=shape("f"))
    assert prune_schema(schema, ["e", "b.d", "a"]) == shape(
        "a", b=shape("d"), e=shape("f")
    )


def test_extracts_short_and_full_log_field_values(check):
    def extract_status(payload):
        return array(
            short_value(decode_log_line(payload), "status"),
            full_value(decode_log_line(payload), "status"),
        )

    check(
        extract_status,
        {
            "status(A (B) C), https(on)": ["A (B", "A (B) C"],
            "upstream_status(502), status(200)": ["502", "200"],
            "status(a\rb)": ["", "a\rb"],
            "status(a b), x_status(c)": ["c", "a b"],
            "sta\ntus(a\tb) ": ["ab", "ab"],
            "status(open": ["", ""],
            None: [None, None],
        },
    )


def test_full_value_allows_any_whitespace_between_comma_and_key(check):
    cases = {}
    for padding in (
        " \r" * (width // 2) + " " * (width % 2) for width in (*range(1, 40), 5000)
    ):
        cases[f"a(1),{padding}status(first), status(second)"] = "first"
        cases[f"a(1){padding}status(false), status(second)"] = "second"
        cases[f"{padding}status(false),{padding}a(1)"] = ""
    check(lambda line: full_value(line, "status"), cases)


def test_full_value_matches_reference_on_random_lines(check):
    def parse_status(line):
        opening = re.search(r"(\A|,\s*)status\(", line, re.ASCII)
        rest = line[opening.end() :] if opening else ""
        closing = re.search(r"\)(\s*\Z|,\s*\w+\()", rest, re.ASCII)
        return rest[: closing.start()] if closing else ""

    tokens = ["status(", ", status(", "), a(", *"(),, \r\f_x\x85\xa0雾😀", " " * 15]
    rng = random.Random(0)
    lines = ["".join(rng.choices(tokens, k=length % 20)) for length in range(20_000)]
    check(
        lambda line: full_value(line, "status"),
        {line: parse_status(line) for line in lines} | {None: None},
    )


def test_cells_are_unquoted_but_not_trimmed(check):
    long_text = 'x\\"' * 50_000
    check(
        split_cells,
        {
            'a,"b,\nc","\\"\\\\",d\\e': ["a", "b,\nc", '"\\', "d\\e"],
            ',"", x ,': [None, None, " x ", None],
            "": [None],
            f'"{long_text}"': ['x"' * 50_000],
        },
    )
    check(header_names, {" a , b,,c ": ["a", "b", "", "c"]})


def test_great_circle_distance_including_antipodal_points(spark):
    def point(latitude, longitude):
        return struct(
            lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
        )

    point_pairs = [
        (point(0, 0), point(0, 90)),
        (point(8, 0), point(-8, 180)),
        (point(0, 179.5), point(0, -179.5)),
    ]
    distances = (
        spark.range(1).select(*[great_circle_km(*pair) for pair in point_pairs]).first()
    )
    assert list(distances) == pytest.approx([10007.5, 20015.1, 111.2], abs=0.1)


def test_full_value_stays_fast_on_false_key_matches_and_unclosed_fields(check):
    start_time = time.monotonic()
    cases = {
        f"http_cookie({'a status(' * 120_000}), status(201)": "201",
        ", status(" * 120_000: "",
    }
    check(lambda line: full_value(line, "status"), cases)
    assert time.monotonic() - start_time < 30


def test_parse_verbatim_preserves_number_formatting(check):
    check(
        lambda text: parse_verbatim(text, shape("n"))["n"],
        {
            '{"n":12345678.5}': "12345678.5",
            '{"a":"x\\":2.0,","b":[1.0,-7],"n": 1.50}': "1.50",
            '{"n":-1E+3}': "-1E+3",
            '{"n":-0}': "-0",
            '{"n":"1.0 and 2.50"}': "1.0 and 2.50",
            '{"n":{"inner":0.5}}': '{"inner":0.5}',
            '{"n":1.5.5}': None,
        },
    )
