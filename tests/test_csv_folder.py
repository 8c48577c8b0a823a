"""Tests for the CSV source and sink, using the standard library's parser as a reference."""

import csv
import io
import os
import random
from pathlib import Path

import pytest

from clubmart.functions.times import utc
from clubmart.sources.csv_folder import (
    CsvFolder,
    drop_header_rows,
    field_named,
    read_csv,
    write_csv,
)
from tests.support import assert_rows, make_df, collect_rows, settings, write_files

# Synthetic, deliberately garbled text fragments for fuzzing CSV values.
EDGE_CASE_FRAGMENTS = [
    "a",
    "é",
    "漢",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "\x00",
]


def random_csv_value(rng):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5])))


def random_csv_text(rng, num_records):
    buffer = io.StringIO()
    for _ in range(num_records):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        fields = [random_csv_value(rng) for _ in range(rng.randrange(5))]
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerow(fields)
    return buffer.getvalue() + rng.choice(["", "no,line,end"])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reader_matches_stdlib_parser(spark, tmp_path, seed):
    rng = random.Random(seed)
    files = {
        f"{n}.csv": random_csv_text(rng, rng.choice([1, 5, 200])) for n in range(12)
    }
    files["_underscore.csv"] = random_csv_text(rng, 50)
    files["long break.csv"] = 'a,"b\nb"\n1,"' + "line\n" * 900 + '"\n2,3\n'
    files |= {
        "blank.csv": "\na,b\n1,2\n",
        "blank crlf.csv": "\r\na,b\r\n",
        "day.csv": "a\n2026-01-01",
    }
    folder = CsvFolder(spark, write_files(tmp_path / "in", files))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        actual = sorted(
            collect_rows(drop_header_rows(folder.rows()).drop("modified_at"))
        )

    expected = []
    for name, text in sorted(files.items()):
        header, *records = csv.reader(io.StringIO(text, newline=""))
        expected += [
            (f"in/{name}", tuple(header or [""]), tuple(row)) for row in records if row
        ]
    assert [(path, header, fields) for path, _, header, fields in actual] == expected


def test_reads_only_visible_top_level_csv_files(spark, tmp_path):
    included = ["a.csv", "b (1).csv", "50%+é.csv", "_c.csv", "_k=v.csv", "[x].csv"]
    skipped = [
        ".d.csv",
        "e.CSV",
        "f.csv.tmp",
        "old/g.csv",
        "day=1/h.csv",
        "_i.csv.d/j.csv",
    ]
    files = {name: "n\n1\n" for name in included + skipped} | {"empty.csv": ""}
    folder = CsvFolder(spark, write_files(tmp_path / "my input", files))

    paths = [(f"my input/{name}",) for name in included]
    assert_rows(drop_header_rows(folder.rows()).select("file_path"), paths)
    assert_rows(folder.files(), [*paths, ("my input/empty.csv",)])


def test_reads_dot_files_when_enabled(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {".a.csv": "n\n1\n", "b.csv": "n\n2\n"})
    records_df = drop_header_rows(CsvFolder(spark, input_dir, dot_files=True).rows())
    assert_rows(
        records_df.select("file_path", "fields"),
        [("in/.a.csv", ["1"]), ("in/b.csv", ["2"])],
    )


def test_empty_folder_has_no_rows(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    assert (
        folder.rows().count()
        == folder.files().count()
        == folder.landing_times().count()
        == 0
    )


def test_duplicate_column_name_resolves_to_last_occurrence(spark, tmp_path):
    files = {"a.csv": 'x,y,x\n1,2,3,4\n5\n6,"",\n', "b.csv": "Y,x\n7, 8\n"}
    records_df = drop_header_rows(CsvFolder(spark, write_files(tmp_path, files)).rows())
    assert_rows(
        records_df.select(field_named("x").alias("x"), field_named("y").alias("y")),
        [("3", "2"), (None, None), (None, None), (" 8", None)],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, multi_line):
    input_dir = write_files(tmp_path, {"a.csv": 'x,y\n5" disk,1\nplain,2\n'})
    folder = CsvFolder(spark, input_dir, multi_line)
    fields_df = drop_header_rows(folder.rows()).select("fields")
    assert_rows(fields_df, [(['5" disk', "1"],), (["plain", "2"],)])


@pytest.mark.parametrize("size_bytes", [1_000, 9_000_000])
def test_handles_bom_and_unescaped_quote_regardless_of_file_size(
    spark, tmp_path, size_bytes
):
    filler = "x" * 97
    num_filler_rows = size_bytes // 100
    text = (
        '\N{BYTE ORDER MARK}"a",b\n5" disk,1\n'
        + f"{filler},2\n" * num_filler_rows
        + '"two\nlines",3\n'
    )
    records_df = drop_header_rows(
        CsvFolder(spark, write_files(tmp_path, {"a.csv": text})).rows()
    )
    assert_rows(
        records_df.groupBy(
            field_named("a").alias("a"), field_named("b").alias("b")
        ).count(),
        [('5" disk', "1", 1), (filler, "2", num_filler_rows), ("two\nlines", "3", 1)],
    )


def test_single_line_mode_reads_file_split_across_partitions(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}n\r\n" + "".join(
        f"{number}\r\n" for number in range(2000)
    )
    folder = CsvFolder(spark, write_files(tmp_path, {"a.csv": text}), multi_line=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        records_df = drop_header_rows(folder.rows()).orderBy("position")
    assert collect_rows(records_df, field_named("n")) == [
        (str(number),) for number in range(2000)
    ]


def test_landing_times_default_to_modification_times(spark, tmp_path):
    mtimes = {
        "a.csv": "2026-01-01 10:00",
        "empty.csv": "2026-01-01 11:00",
        "_b.csv": "2026-01-02",
    }
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "x\n", "empty.csv": "", "_b.csv": "x\n"}
    )
    for name, mtime in mtimes.items():
        os.utime(Path(input_dir) / name, (0, utc(mtime).timestamp()))
    assert_rows(
        CsvFolder(spark, input_dir).landing_times(),
        [(f"in/{name}", mtime) for name, mtime in mtimes.items()],
    )


def test_raises_when_file_is_missing_from_arrival_log(spark, tmp_path):
    folder = CsvFolder(spark, write_files(tmp_path / "in", {"a.csv": "x\n"}))
    log_df = make_df(
        spark, "file_path string, landed_at timestamp", [("in/b.csv", "2026-01-01")]
    )
    with pytest.raises(Exception, match="No arrival is logged for in/a.csv"):
        folder.landing_times(log_df).collect()


def test_written_values_round_trip_through_all_readers(spark, tmp_path):
    rng = random.Random(2)
    rows = [tuple(random_csv_value(rng) for _ in range(3)) for _ in range(2000)]
    write_csv(make_df(spark, "a string, b string, c string", rows), str(tmp_path))

    csv_folder_rows = collect_rows(
        drop_header_rows(CsvFolder(spark, str(tmp_path)).rows()), "fields"
    )
    assert sorted(fields for (fields,) in csv_folder_rows) == sorted(rows)
    assert_rows(read_csv(spark, str(tmp_path), "abc"), rows)
    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += list(csv.reader(file))[1:]
    assert sorted(map(tuple, stdlib_rows)) == sorted(rows)
