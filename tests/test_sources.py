"""Tests for loading CSV exports. All IDs, phone numbers and messages are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from studytrail import Warehouse
from studytrail.sources import jobs
from studytrail.sources.csv_exports import CsvExports
from studytrail.sources.schemas import MESSAGES, ROSTER, VIDEO
from tests.support import assert_rows_equal, landing_file_row, write_files, write_tables


def test_matches_columns_by_name_and_preserves_values(spark, tmp_path):
    files = {
        "a/crm_students.csv": "\ufeffgrade,student_id,parent_phone\r\n"
        '+7,007,+9990001\r\n7.0,"NA"\r\n',
        "b/crm_students.csv": "student_id,house\n\n s1 ,Red\n",
        "b/bq_messages.csv": 'payload,student_id\n"{""text"": ""a,b\\\\""\n}",s1\n',
    }
    exports = CsvExports.find(spark, write_files(tmp_path, files))
    assert_rows_equal(
        exports.read(ROSTER).select("student_id", "grade", "parent_phone", "house"),
        [
            ("007", 7, "+9990001", None),
            (None, None, None, None),
            (" s1 ", None, None, "Red"),
        ],
    )
    assert_rows_equal(
        exports.read(MESSAGES).select("payload"), [('{"text": "a,b\\\\"\n}',)]
    )
    assert dict(exports.read(VIDEO).dtypes)["progress_percent"] == "double"


@pytest.mark.parametrize("piece_bytes", [1, 23, 2**20])
def test_random_text_round_trips_across_quoting_modes_and_split_sizes(
    spark, tmp_path, piece_bytes
):
    rng, files, expected = random.Random(9), {}, []
    tokens = [
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\0",
        "\ufeff",
        "\u2028",
        "#",
        "é",
        "NA",
    ]
    columns = ["payload", "a.b `c`", "path", "two\nlines"]
    for school in range(30):
        header = rng.sample(columns, len(columns))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(buffer, header, quoting=quoting)
        writer.writeheader()
        for _ in range(rng.randrange(20)):
            row = {
                name: "".join(rng.choices(tokens, k=rng.randrange(5)))
                for name in columns
            }
            writer.writerow(row)
            values = (
                None if row[name] in ("", "NA") else row[name]
                for name in sorted(columns)
            )
            expected.append((f"_{school}/notes.csv", *values))
        files[f"_{school}/notes.csv"] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    exports = CsvExports.find(
        spark, write_files(tmp_path / "in", files), piece_bytes=piece_bytes
    )
    exports.load(Warehouse(spark, str(tmp_path / "out")), ["notes"])
    assert_rows_equal(spark.table("source.notes"), expected)


def test_large_file_is_split_across_partitions_and_parsed_correctly(spark, tmp_path):
    # Stray quotes, quoted text that looks like records, and NULs stress split boundary detection.
    fields = [
        '5" tall',
        '"a,b\nc,d"',
        '"\n"',
        '",""\n"",x"',
        '"\0,\x01\x03"',
        "\ufeff",
        "w" * 80,
    ]
    rng = random.Random(4)
    widths = rng.choices([1, 2, 2, 2], k=250_000)
    text = "a,b\n" + "\n".join(
        ",".join(rng.choices(fields, k=width)) for width in widths
    )
    expected = Counter(
        tuple([*record, None][:2]) for record in csv.reader(io.StringIO(text[4:]))
    )
    folder = write_files(tmp_path, {"t.csv": text})
    for piece_bytes in (2**25, 2**16):
        df = CsvExports.find(spark, folder, flat=True, piece_bytes=piece_bytes).read(
            "t"
        )
        assert_rows_equal(
            df.groupBy("a", "b").count(), [(*key, n) for key, n in expected.items()]
        )
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 250_000 * 0.7


def test_split_reads_match_unsplit_reads_with_malformed_quoting(spark, tmp_path):
    # Synthetic fuzz input.
    rng = random.Random(2)
    tokens = ['"', '"', ",", "\n", "\r\n", "\r", "x", "é"]
    headers = ["a,b,c\n", '\ufeff"a\n",b,c\r\n', '\n\na,b",c\n']
    files = {
        f"{n}/t.csv": rng.choice(headers) + "".join(rng.choices(tokens, k=n % 40))
        for n in range(400)
    }
    folder = write_files(tmp_path, files)
    unsplit_exports = CsvExports.find(spark, folder)
    assert unsplit_exports.report().select("status").distinct().count() == 2
    for piece_bytes in (2, 7):
        split_exports = CsvExports.find(spark, folder, piece_bytes=piece_bytes)
        assert_rows_equal(
            split_exports.report().drop("problem"),
            unsplit_exports.report().drop("problem"),
        )
        assert_rows_equal(split_exports.read("t"), unsplit_exports.read("t"))
    assert_rows_equal(split_exports.column_types(), unsplit_exports.column_types())


@pytest.mark.parametrize("piece_bytes", [3, 2**20])
def test_malformed_files_load_no_rows_and_do_not_block_valid_files(
    spark, tmp_path, piece_bytes
):
    # Every file except the first is intentionally malformed.
    files = {
        "good/t.csv": "a,b\n1,2\n",
        "long/t.csv": "a,b\n3,4\n5,6,\n",
        "empty/t.csv": "",
        "unclosed/t.csv": 'a,b\n"7,8\n',
        "unclosed-last/t.csv": 'a,b\n1,2\n7,"8\n9,0\n',
        "blank/t.csv": "\ufeff\r\n\n",
        "twice/t.csv": "a,a\n1,2\n",
        "binary/t.csv": b"a,b\n\xff\xfe,1\n",
        "binary-later/t.csv": b"a,b\n" + b"1,2\n" * 3000 + b"\xff,1\n",
    }
    exports = CsvExports.find(
        spark, write_files(tmp_path, files), piece_bytes=piece_bytes
    )
    assert_rows_equal(exports.read("t"), [("good/t.csv", 1, 2)])
    failed_df = exports.report().where("status = 'failed' AND problem IS NOT NULL")
    assert_rows_equal(
        failed_df.select("path", "rows_loaded"), [(path, 0) for path in list(files)[1:]]
    )


def test_reload_overwrites_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"), {"source": "reloaded"})
    for content in ("name\nfirst\n", "name\nsecond\n"):
        folder = write_files(
            tmp_path / "in", {"staff.csv": content, "old/staff.csv": "name\nold\n"}
        )
        CsvExports.find(spark, folder, flat=True).load(warehouse)
    assert_rows_equal(spark.table("reloaded.staff"), [("staff.csv", "second")])
    assert spark.table(f"reloaded.{ROSTER}").isEmpty()


def test_prevents_path_traversal_in_archived_paths(spark, tmp_path):
    outside_path = tmp_path / "outside.csv"
    paths = ["../t.csv", f"{'../' * 12}{outside_path}", str(outside_path)]
    folder = write_tables(
        tmp_path / "tables", [landing_file_row(path, "a\n1\n") for path in paths]
    )
    report_df = jobs.load_csv_folders(spark, folder)
    assert_rows_equal(report_df, [(path, None, "skipped", 0) for path in paths])
    assert not outside_path.exists()


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    folder = write_files(tmp_path, {"t.csv": 'a,b\rc\r\ns1,ab\rcd\r\ns2,\r"e\n'})
    df = CsvExports.find(spark, folder, flat=True).read("t")
    assert df.columns == ["path", "a", "b\rc"]
    assert_rows_equal(df.drop("path"), [("s1", "ab\rcd"), ("s2", '\r"e')])


def test_registers_tables_with_unique_sql_names_and_inferred_schemas(spark, tmp_path):
    files = {
        "a/Attendance.csv": "days,share,note,unused\n+3,1,7,\n",
        "b/Attendance.csv": "days,share,note\nNA,0.5,late\n",
        "c/Attendance.csv": "days\ntoo,long\n",
        **{
            f"a/{stem}.csv": "name\n"
            for stem in ("attendance", "term 1", "term-1", "出席")
        },
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    CsvExports.find(spark, write_files(tmp_path / "in", files)).load(warehouse)
    sql_names = dict(
        spark.table("quality.csv_tables").select("table_name", "sql_name").collect()
    )
    assert len(set(sql_names.values())) == 5
    attendance_df = spark.sql(
        f"SELECT days, share, note, unused FROM {sql_names.pop('Attendance')}"
    )
    assert [dtype for _, dtype in attendance_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_rows_equal(attendance_df, [(3, 1.0, "7", None), (None, 0.5, "late", None)])
    assert all(
        spark.table(name).dtypes[1] == ("name", "string") for name in sql_names.values()
    )
