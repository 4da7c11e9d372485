"""Tests for upload notifications. All messages are synthetic."""

import json

import pytest

from barwright.notifications.announce import build_upload_messages
from barwright.notifications.dead_letters import dead_letters
from barwright.notifications.dispatch import dispatch, outcomes, get_requested_slugs
from barwright.notifications.records import extract_notified_partitions
from barwright.plans.request import IngestRequest
from barwright.refining.end_to_end import run_end_to_end
from tests.compare import assert_same_rows, list_data_files
from tests.rows import (
    make_bar,
    day,
    deliveries,
    make_object_key,
    line,
    make_message,
    raw_bars,
    record,
    make_vendor_quotes_df,
)


def test_manifest_preserves_valid_records_unchanged_and_in_order(spark):
    keys = ["z%3D+", 'é"\n', "z%3D+"]
    records = [record(keys[0]), record("", "b"), None, record(keys[1]), record(keys[2])]
    outcome = outcomes(deliveries(spark, [make_message(1, *records)])).first()
    objects = [{"bucket": "main", "key": key} for key in keys]
    assert (outcome.status, outcome.object_count) == ("started", 3)
    assert outcome.manifest == json.dumps(
        objects, separators=(",", ":"), ensure_ascii=False
    )


def test_each_valid_delivery_requests_refine_run(spark, tmp_path):
    valid_message = make_message(
        1, record(make_object_key("X Y.ZQ", day(2))), record("readme.txt")
    )
    invalid_messages = [
        make_message(2),
        make_message(3, record("key", None)),
        make_message(4) | {"payload": "{"},
    ]
    requests_df = dispatch(
        deliveries(spark, [valid_message, valid_message, *invalid_messages]),
        "refine",
        str(tmp_path),
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored_df.select("request_id", "job_name"), [(1, "refine")] * 2)
    assert_same_rows(get_requested_slugs(requests_df), [("X Y_ZQ",)])
    assert dispatch(
        deliveries(spark, [valid_message]), "refine", str(tmp_path)
    ).isEmpty()


@pytest.mark.parametrize("job_name", [None, ""])
def test_dispatch_requires_job_name(spark, tmp_path, job_name):
    with pytest.raises(ValueError, match="not configured"):
        dispatch(deliveries(spark, []), job_name, str(tmp_path))


def test_dead_letters_include_first_failure_reason_and_payload(spark):
    valid_key = make_object_key("A", day(2))
    invalid_date_key = "raw/dt=2025-02-30/ticker=A/data.parquet"
    invalid_records = [
        record("", ""),
        record(None),
        record("a%z"),
        record(invalid_date_key),
    ]
    mixed_message = make_message(1, record(valid_key), *invalid_records)
    dead_letters_df = dead_letters(deliveries(spark, [mixed_message, mixed_message]))
    reasons = enumerate(
        ["no_bucket", "no_key", "undecodable_key", "not_a_partition"], start=2
    )
    expected = [
        (position, reason, mixed_message["payload"]) for position, reason in reasons
    ]
    assert_same_rows(
        dead_letters_df.select("record_pos", "reason", "payload"), expected
    )


def test_upload_messages_list_each_partition_once(spark):
    bars_df = raw_bars(
        spark,
        [
            make_bar(symbol, n)
            for symbol in ("A+B C", "^IX", "5%")
            for n in (1, 1, 2, 40)
        ],
    )
    partitions_df = extract_notified_partitions(
        build_upload_messages(bars_df, "main", "raw/eq")
    )
    assert_same_rows(
        partitions_df.select("dt", "ticker"), bars_df.select("dt", "ticker").distinct()
    )


def test_pipeline_skips_refine_without_uploads(spark, tmp_path, open_refined):
    quotes_df = make_vendor_quotes_df(spark, [line("A", 1, "n/a")])
    request = IngestRequest(str(tmp_path))
    assert run_end_to_end(
        quotes_df, request, f"{tmp_path}/messages", open_refined()
    ).isEmpty()
    assert not open_refined().entry.exists()


def test_later_delivery_is_refined_incrementally_from_manifests(
    spark, tmp_path, open_refined
):
    def run_pipeline(*lines):
        request = IngestRequest(str(tmp_path), overwrite=True)
        messages_path = f"{tmp_path}/messages"
        return run_end_to_end(
            make_vendor_quotes_df(spark, lines), request, messages_path, open_refined()
        )

    run_pipeline(line("A.B", 1, 1), line("OTHER", 1, 7))
    files_before = list_data_files(tmp_path / "refined")
    refined_df = run_pipeline(line("A.B", 2, 3, fetch=2)).select("ticker", "close_ma_5")
    assert_same_rows(refined_df, [("A.B", 1.0), ("A.B", 2.0), ("OTHER", 7.0)])
    assert files_before < list_data_files(tmp_path / "refined")
