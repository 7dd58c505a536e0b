"""Edge-case tests for the column expressions."""

import sys
from datetime import date, datetime

from pyspark.sql import functions as F

from feeledger.functions import fees, ids, links, text, times


def assert_maps(spark, column_fn, data_type: str, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_has_text_treats_only_unicode_whitespace_as_blank(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    whitespace = {character for character in characters if character.isspace()}
    sample = {*characters[:0x3100], *whitespace, chr(0xFEFF)}
    cases = {character * 2: character not in whitespace for character in sample}
    assert_maps(
        spark, text.has_text, "string", cases | {None: False, "": False, " 0 ": True}
    )


def test_parse_id_extracts_number_or_returns_null(spark):
    valid_ids = {
        "WO-000041": 41,
        "WO-1000000": 1_000_000,
        "X-7-9": 7,
        "- +12 ": 12,
        f"WO-{'0' * 30}5": 5,
        f"WO-{2**63 - 1}": 2**63 - 1,
    }
    invalid_ids = [
        None,
        "",
        "WO000041",
        "WO-",
        "WO--5",
        "WO-1.5",
        "WO-7\n",
        "WO-٣",
        f"WO-{2**63}",
    ]
    assert_maps(spark, ids.parse_id, "string", valid_ids | dict.fromkeys(invalid_ids))


def test_format_id_zero_pads_without_truncating(spark):
    cases = {0: "WO-000000", 42: "WO-000042", 1_000_000: "WO-1000000", None: None}
    assert_maps(spark, ids.format_id, "long", cases)


def test_next_number_does_not_overflow_at_max_long(spark):
    cases = {"WO-999999": "WO-1000000", f"WO-{2**63 - 1}": f"WO-{2**63}", "WO-x": None}
    assert_maps(
        spark,
        lambda last_id: ids.format_id(ids.next_number(last_id, F.lit(1))),
        "string",
        cases,
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 9, 987_000)
    before_gap = F.expr("TIMESTAMP_NTZ '2024-03-10 01:30:10.5'")
    expected = {
        times.format_timestamp: "2024-03-10 02:30:09",
        times.whole_seconds: datetime(2024, 3, 10, 2, 30, 9),
        times.hour_start: datetime(2024, 3, 10, 2),
        times.month_start: date(2024, 3, 1),
        times.month_label: "2024-03",
        times.month_number: 202403,
        lambda ts: times.seconds_between(before_gap, ts): 3599,
        lambda ts: times.seconds_between(ts, before_gap): -3600,
        lambda ts: times.millis_between(before_gap, ts): 3_599_487,
    }
    for column_fn, value in expected.items():
        assert_maps(spark, column_fn, "timestamp_ntz", {dst_gap_ts: value, None: None})


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:00\n",
        "2023-01-01",
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_maps(spark, times.parse_timestamp, "string", valid | dict.fromkeys(invalid))


def test_attachment_path_contains_timestamp_and_original_name(spark):
    saved_at = F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:09.9'")
    cases = {"a - b:c.pdf": "uploads/20240310_023009_a - b:c.pdf", None: ""}
    assert_maps(
        spark, lambda name: links.attachment_path(saved_at, name), "string", cases
    )


def test_parses_timestamp_and_original_name_from_stored_name(spark):
    prefixed_name = "20240310_023009__a_b.pdf"
    plain_name = "readme_of_this_folder.txt"
    saved_at = datetime(2024, 3, 10, 2, 30, 9)
    assert_maps(
        spark, links.stored_time, "string", {prefixed_name: saved_at, plain_name: None}
    )
    assert_maps(
        spark,
        links.original_name,
        "string",
        {prefixed_name: "_a_b.pdf", plain_name: plain_name},
    )


def test_departments_rank_in_form_order(spark):
    cases = {"Receiving": 1, "Shipping": 2, "Crossdock": 3, "shipping": 4, None: 4}
    assert_maps(spark, fees.department_rank, "string", cases)
