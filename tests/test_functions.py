"""Column function tests using synthetic, deliberately malformed cells, keys and payloads."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, col, lit, struct

from barwright.functions import cells, clock, naming, numbers, payloads
from barwright.functions.identity import make_bar_id, row_hash
from tests.rows import values


def apply_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    df = values(spark, {"given": data_type}, [(value,) for value in inputs])
    return dict(df.select("given", column_fn(col("given"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_number_parses_only_decimal_scientific_and_infinity(spark, either_ansi_mode):
    valid_cases = {
        " 12 ": 12,
        "+12.5": 12.5,
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "-INFinity": -math.inf,
    }
    invalid_inputs = [
        None,
        "",
        "nan",
        "1d",
        "1f",
        "1,000",
        "0x1p3",
        "1_0",
        "\t7",
        "7\n",
        "−5",
        "١٢",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, cells.number, expected) == expected


def test_volumes_are_truncated_and_never_null(spark, either_ansi_mode):
    valid_cases = {"1.9": 1, "-1.9": -1, "2.5e3": 2500} | {
        str(n): n for n in (2**53 + 1, -(2**63))
    }
    expected = valid_cases | dict.fromkeys(
        [None, "x", "inf", "-.9", "1e19", "-1e19", str(2**63)], 0
    )
    assert apply_column_function(spark, cells.volume, expected) == expected


def test_volume_is_altered_flags_only_lossy_casts(spark):
    expected = dict.fromkeys(["1.5", "1e-1", "inf", "1e30", "9" * 30], True)
    expected |= dict.fromkeys(["7", "7.000", "1.5e1", "word", None], False)
    assert apply_column_function(spark, cells.volume_is_altered, expected) == expected


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eEdfx ", max_size=5), min_size=150, max_size=150))
def test_numeric_parsing_matches_python(spark, texts):
    def parse_in_python(text):
        try:
            value = float(text)
        except ValueError:
            return None, 0
        return value, int(Decimal(text)) if abs(value) < 2**63 else 0

    actual = apply_column_function(
        spark, lambda cell: struct(cells.number(cell), cells.volume(cell)), texts
    )
    assert {text: tuple(pair) for text, pair in actual.items()} == {
        t: parse_in_python(t) for t in texts
    }


def test_leading_date_parses_iso_prefix_and_ignores_offset(spark, either_ansi_mode):
    valid_inputs = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29 15:00",
        "2024-02-29T23:59:00-09:00",
    ]
    invalid_inputs = [
        None,
        "",
        "bad",
        "2025-02-29",
        "02/01/2025",
        "2025-1-2",
        "2025",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid_inputs, date(2024, 2, 29)) | dict.fromkeys(
        invalid_inputs
    )
    assert apply_column_function(spark, cells.leading_date, expected) == expected


def test_slug_replaces_carets_and_dots(spark):
    expected = {
        "^ZQX": "idx_ZQX",
        "A.B.C": "A_B_C",
        "A_B": "A_B",
        "^^": "idx_idx_",
        "007": "007",
    }
    assert apply_column_function(spark, naming.slug, expected) == expected


def test_object_keys_round_trip_through_notification_payload(spark):
    def round_trip(slug):
        keys = array(naming.object_key(lit(date(2025, 3, 4)), slug, "raw/eq"))
        parsed_objects = payloads.parse_valid_objects(
            payloads.build_notification_payload(lit("main"), keys)
        )
        return naming.extract_partition_slug(
            naming.extract_partition_path(parsed_objects[0]["key"])
        )

    slugs = ["A_B", "X Y", "A+B", "P&Q=1", "5%", "%41", 'Å"Ö']
    assert apply_column_function(spark, round_trip, slugs) == {
        slug: slug for slug in slugs
    }


def test_payload_must_be_single_well_formed_json_object(spark):
    record_counts = {"{}": 0, ' {"Records":[{},null]}\n': 2, '{"records":[{}]}': 0}
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        '{"Records":[',
        "{'Records':[]}",
    ]
    injection_payloads = [
        '{}],"x":[1',
        '{}],"closed":true} junk',
        '1],"body":[{}',
        "{},{}]}",
        '{"a":"',
    ]
    expected = record_counts | dict.fromkeys(invalid_payloads + injection_payloads)
    actual = apply_column_function(
        spark,
        lambda text: array_size(payloads.parse_notification_objects(text)),
        expected,
    )
    assert actual == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 37, 0, 999)
    start_ts = clock.timestamp_literal(datetime(2025, 3, 9, 1, 37))

    def compute_floor_and_elapsed(ts):
        return struct(clock.floor_minutes(ts, 5), clock.millis_between(start_ts, ts))

    actual = apply_column_function(
        spark, compute_floor_and_elapsed, [dst_gap_ts], "timestamp_ntz"
    )
    assert tuple(actual[dst_gap_ts]) == (datetime(2025, 3, 9, 2, 35), 3_600_000)


def test_log_ratio_is_finite_when_ratio_overflows(spark):
    actual = apply_column_function(
        spark,
        lambda numerator: numbers.log_ratio(numerator, lit(1e-300)),
        [1e300],
        "double",
    )
    assert actual[1e300] == pytest.approx(600 * math.log(10))


def test_bar_ids_are_unique_and_preserve_line_order(spark):
    line_numbers = [-(2**31), 0, 1, 2**31 - 1]
    bar_ids = apply_column_function(
        spark, lambda line_no: make_bar_id(lit(2**31 - 1), line_no), line_numbers, "int"
    )
    assert sorted(line_numbers, key=bar_ids.get) == line_numbers and len(
        set(bar_ids.values())
    ) == len(line_numbers)


def test_row_hash_distinguishes_null_positions(spark):
    df = values(spark, {"a": "int", "b": "int"}, [(1, None), (None, 1)])
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2
