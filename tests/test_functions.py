"""Tests for timestamp parsing, JSON payload extraction and SQL helpers."""

from __future__ import annotations

from datetime import datetime

from studytrail.functions.payloads import with_payload_text
from studytrail.functions.sql import sql_transform, text_literal
from studytrail.functions.times import parse_timestamp
from tests.support import assert_rows_equal


def test_parses_only_valid_timestamps(spark):
    # This time falls in a daylight saving gap in the session time zone.
    timestamp = datetime(2026, 9, 6, 0, 30)
    expected = {
        "2026-09-06 00:30:00": timestamp,
        "  2026-09-06T00:30:00Z ": timestamp,
        "2026-09-06 00:30:00-23:59": timestamp,
        "2026-09-06 00:30:00.000025+05:30": timestamp.replace(microsecond=25),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2026-02-29 00:00:00": None,
        "2026-09-06 24:00:00": None,
        "2026-09-06 00:30:60": None,
        "2026-09-06 00:30": None,
        "2026-9-6 0:30:00": None,
        "2026-09-06 00:30:00 UTC": None,
        "2026-09-06 00:30:00\n": None,
        "２０２６-09-06 00:30:00": None,
        "now": None,
        "": None,
        None: None,
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows_equal(
        input_df.select("text", parse_timestamp("text")), expected.items()
    )


def test_payload_text_requires_single_json_object_with_string_field(spark):
    expected = {
        '{"topic": "D\\u00e9bat", "subject": "other"}': "Débat",
        ' {"topic": 3,\n "subject": "Maps"} ': "Maps",
        '{"topic": ""}': "",
        '{"topic": "%s"}' % ("x" * 20_000): "x" * 20_000,
        '{"Topic": "case"}': None,
        '{"topic": ["list"]}': None,
        '{"inner": {"topic": "nested"}}': None,
        '[{"topic": "in a list"}]': None,
        '{"topic": "cut off"': None,
        '{"topic": "first"} {"topic": "second"}': None,
        '{"topic": "first"}, {"topic": "second"}': None,
        "{'topic': 'single quotes'}": None,
        '{"topic":"a"}],"x":[1': None,
        '{"topic":"a"}],"closed":true}': None,
        "null": None,
        "": None,
        None: None,
    }
    messages_df = spark.createDataFrame(
        [(payload,) for payload in expected], "payload string"
    )
    assert_rows_equal(
        with_payload_text(messages_df, "topic", "topic", "subject"), expected.items()
    )


def test_text_literal_escapes_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041 %_ {x} :y",
        "é\n-- ;",
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(text_literal, texts))}").first())
        == texts
    )


def test_sql_transform_drops_temp_views_and_keeps_input_cached(spark):
    double_ids = sql_transform(lambda view: f"SELECT 2 * id FROM {view}")
    input_df = spark.range(2).cache()
    initial_view_count = spark.sql("SHOW VIEWS").count()
    assert_rows_equal(double_ids(input_df), [(0,), (2,)])
    assert spark.sql("SHOW VIEWS").count() == initial_view_count
    assert input_df.storageLevel.useMemory
    input_df.unpersist()
