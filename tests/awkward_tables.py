"""Small input tables sampled from edge-case values to produce many ties, nulls and duplicates.

Only the declared key and required-column constraints are guaranteed. All names, contact details and
corrupt images are synthetic.
"""

import csv
import io
import random
import struct
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from clubmart.functions.times import utc
from tests.support import arrow_table

BIG_ID = 2**62

NAMES = [
    *["Ada Tan", " Ada\tTan\n", "Dr. Ben Lim", "MR dr.. Bo de Li, jr PhD"] * 4,
    *["Ms\xa0Zoë\x1cÅs III"] * 4,
    *["Mrs", "Dr. Who", "Malcolm V", "Md Jr", "Md Ali Dr", "Mr.Bo Li", ". ..", "😀 漢"],
    *["", " ", None],
    "Bo " + "jr " * 500 + "Li",
]
BIRTHDAYS = [
    *["1990-01-05", " 1990/1/5 ", "02/27/1974", "14-03-1973", "2004-01-01", "0001-1-1"]
    * 4,
    *[
        "2004-01-02",
        "2000-02-29",
        "1900-02-29",
        "1582-10-10",
        "9999-12-31",
        "0000-01-01",
    ],
    *[
        "27/02/1974",
        "13/13/1990",
        "1-2/1990",
        "19860110",
        "1990-001-05",
        "١٩٩٠-01-05",
        "",
        None,
    ],
]
EMAILS = [
    *[
        "a@x.com",
        "A@x.com",
        " a@x.com",
        "b@x.net",
        "É@x.com",
        "é@x.com",
        "a@.com",
        "a@b@c.net",
    ]
    * 2,
    *["a@x.com\n", "a\n@\nx.com", "@x.com", "a@x.COM", "x.com", "", " ", None],
]
MOBILES = [
    *["12345678", " 00000001\t"] * 8,
    "1234567",
    "1234 5678",
    "１２３４５６７８",
    "",
    None,
]
ITEM_NAMES = [
    "Pen",
    "pen",
    " Pen",
    "",
    "Ünï",
    "😀",
    "～",
    *(f"Item {n}" for n in range(23)),
]
PRICES = ["0.00", "0.01", "1.50", "1.50", "20.00", "20.00", "-3.00", "9999999999.99"]
WEIGHTS = ["0.001", "0.350", "0.350", "2.000", "2.000", "0.000", "-1.000", "99999.999"]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 0, -2, 2**31 - 1]
STATUSES = [*["pending", "completed"] * 4, "Completed", "pending ", ""]
OPS = ["insert", "insert", "update", "update", "delete", "discontinue", "INSERT"]
VERBS = [
    "grant",
    "grant",
    "revoke",
    *["select", "update"] * 2,
    "insert",
    "delete",
    "SELECT",
]
CONTENT_TYPES = [
    "image/png",
    "image/jpeg",
    "IMAGE/PNG",
    "image/jpeg",
    "image/png ",
    None,
]
TABLES = [
    "purchases",
    "purchase_lines",
    "catalog_items",
    "members",
    "later_table",
    None,
]


def make_png(width, height, extra=b""):
    """Build a PNG container with no pixel data."""
    header = struct.pack(">I4sII9x", 13, b"IHDR", width, height)
    return b"\x89PNG\r\n\x1a\n" + header + extra + b"\0\0\0\0IEND\xaeB`\x82"


def make_jpeg_segment(marker, payload):
    """Build one JPEG segment."""
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_jpeg(width, height, extra=b"", frame_marker=0xC0):
    """Build a JPEG container with ``extra`` segments before the frame header."""
    frame = make_jpeg_segment(frame_marker, struct.pack(">BHHB", 8, height, width, 0))
    return b"\xff\xd8" + extra + frame + make_jpeg_segment(0xDA, b"") + b"\x01\xff\xd9"


CONTENTS = [
    *[make_png(3, 2), make_jpeg(640, 480)] * 4,
    *[
        make_png(2**31 - 1, 2**31 - 1),
        make_png(2**31, 1),
        make_png(0, 5),
        make_png(4, 4)[:-1],
        make_png(4, 4)[:10],
    ],
    make_jpeg(
        30,
        20,
        make_jpeg_segment(0xE1, make_jpeg(3, 2))
        + make_jpeg_segment(0xC4, b"\0" * 9)
        + b"\xff",
        0xC2,
    ),
    *[
        make_jpeg(5, 0),
        make_jpeg(5, 5)[:-2],
        b"\xff\xd8\xff\xd9",
        make_png(9, 9, bytes(70_000)),
    ],
    *[make_png(1, 1, bytes(65_536 - len(make_png(1, 1)))), b"GIF89a", b"", None],
]


class EdgeCaseRowGenerator:
    """Generates random edge-case rows, with one method named after each input table."""

    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def ids(self, count):
        return [*range(-2, count - 3), BIG_ID]

    def some_id(self, count):
        """Sample an ID, skewed toward one hot key and occasionally unmatched."""
        return 1 if self.chance.random() < 0.3 else self.pick(self.ids(count + 2))

    def maybe(self, value, probability=0.9):
        return value if self.chance.random() < probability else None

    def near(self, *timestamps):
        """Sample a timestamp at, or one microsecond from, a time boundary used by a job."""
        minutes = self.pick([0, 0, 0, 5, 10, 15, 20, 60, -10, -15, 360, 1440])
        return utc(self.pick(timestamps)) + timedelta(
            minutes=minutes, microseconds=self.nudge()
        )

    def nudge(self):
        return self.pick([0, 0, 0, 1, -1])

    def redelivered(self, rows):
        rows = (
            rows
            + self.chance.choices(rows, k=len(rows) // 4)
            + [rows[0]] * (len(rows) // 3)
        )
        return self.chance.sample(rows, len(rows))

    def csv_text(self, records):
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = self.pick(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        return buffer.getvalue()

    def application_file(self):
        values = {
            "name": NAMES,
            "email": EMAILS,
            "date_of_birth": BIRTHDAYS,
            "mobile_no": MOBILES,
        }
        header = self.chance.sample(list(values), self.pick([4, 4, 4, 3]))
        header += self.pick([[], [], ["name"], ["Name"], ["a,b"]])
        field_counts = [*[len(header)] * 9, 0, 2, 9]
        records = [
            [*(self.pick(values.get(name, NAMES)) for name in header), "surplus"][
                :field_count
            ]
            for field_count in self.chance.choices(
                field_counts, k=self.pick([0, 9, 40])
            )
        ]
        return self.csv_text([header, *records])

    def member_file(self):
        valid_row = [
            "Tan_1",
            ' "Ada",\n',
            "Tan",
            "a@x.com",
            "00010101",
            "00000001",
            "tRUE",
        ]
        invalid_fields = [
            (4, "19900230"),
            (4, "00000101"),
            (4, "199011"),
            (5, "123"),
            (6, "1"),
            (1, ""),
        ]
        invalid_rows = [
            [*valid_row[:i], value, *valid_row[i + 1 :]] for i, value in invalid_fields
        ]
        templates = [
            *[valid_row] * 60,
            [],
            valid_row[:6],
            [*valid_row, ""],
            *invalid_rows,
        ]
        records = [
            list(row) for row in self.chance.choices(templates, k=self.pick([0, 3, 8]))
        ]
        for record in filter(None, records):
            record[0] = f"Tan_{self.some_id(12)}"
        return self.csv_text([["any", "header"], *records])

    def drop_files(self):
        names = [
            *(f"{stem}.csv" for stem in (*range(24), "é 1", "_a", ".b", "c/d")),
            "e.CSV",
        ]
        for folder, make_content in (
            ("input", self.application_file),
            ("successful", self.member_file),
        ):
            yield f"{folder}/empty.csv", utc("2026-07-05 09:30"), ""
            for name in names:
                delay = timedelta(
                    hours=self.pick([0, 0, 1, 3]), microseconds=self.nudge()
                )
                yield f"{folder}/{name}", utc(
                    "2026-07-05 12:00"
                ) + delay, make_content()

    def applications(self):
        for key in self.ids(900):
            hour = self.near("2026-07-03", "2026-07-04")
            landed_at = hour + timedelta(
                hours=self.pick([0, 1, 30]), microseconds=self.nudge()
            )
            yield key, hour, landed_at, *map(
                self.pick, (NAMES, EMAILS, BIRTHDAYS, MOBILES)
            )

    def members(self):
        for key in self.ids(60):
            yield (
                key,
                f"Tan_{self.some_id(12)}",
                self.pick(["Ada", "ADA", "Äda", "äda", "😀a", ""]),
                "Tan",
                self.pick(
                    [self.pick(EMAILS) or "", f"m{self.chance.randrange(60)}@x.com"]
                ),
                self.pick(
                    [
                        "1996-07-01",
                        "1996-07-02",
                        "1964-02-29",
                        "2030-01-01",
                        "0001-01-01",
                    ]
                ),
                self.pick(
                    [f"{self.chance.randrange(70):08d}"] * 8 + ["00000000", "", "7"]
                ),
                self.pick([True, False]),
                self.near("2025-12-01", "2026-03-01", "2026-08-01"),
            )

    def catalog_items(self):
        names = [(name, self.pick(["Acme", "acme", ""])) for name in ITEM_NAMES] + [
            ("Pen", "Zed")
        ]
        for key, name in zip(self.ids(len(names)), names):
            yield key, *name, self.pick(PRICES), self.pick(WEIGHTS)

    def purchases(self):
        days = [
            "2026-01-01",
            "2026-03-01",
            "2026-04-02",
            "2026-06-01",
            "2026-06-03",
            "2026-07-01",
        ]
        for key in self.ids(300):
            totals = self.pick(PRICES), self.pick(WEIGHTS)
            completion = self.pick(STATUSES), self.maybe(self.near(*days), 0.7)
            yield key, self.some_id(60), self.near(*days), *totals, *completion

    def purchase_lines(self):
        line_keys = sorted(
            {(self.some_id(300), self.some_id(20)) for _ in range(1200)} | {(5, 999)}
        )
        for key in line_keys:
            yield *key, self.pick(QUANTITIES), self.pick(PRICES), self.pick(WEIGHTS)

    def basket_lines(self):
        rows = [
            (
                self.maybe(f"Tan_{self.some_id(14)}"),
                self.maybe(self.near("2026-07-02", "2026-07-03 05:00")),
                self.maybe(self.pick([*ITEM_NAMES, "Unlisted"])),
                self.maybe(self.pick(QUANTITIES), 0.95),
                self.near("2026-07-05"),
            )
            for _ in range(600)
        ]
        return self.redelivered(rows)

    def item_changes(self):
        rows = [
            (
                key,
                self.some_id(80),
                self.near("2026-07-02", "2026-07-03 05:00"),
                self.pick(OPS),
                self.maybe(self.some_id(31)),
                self.maybe(self.pick(ITEM_NAMES[:9])),
                self.maybe(self.pick(["Acme", "New"])),
                self.maybe(self.pick(PRICES), 0.8),
                self.maybe(self.pick(WEIGHTS), 0.8),
            )
            for key in self.ids(400)
        ]
        return self.redelivered(rows)

    def purchase_updates(self):
        rows = [
            (
                key,
                self.near("2026-07-02"),
                self.maybe(self.some_id(310)),
                self.maybe(self.pick(STATUSES)),
                self.maybe(self.some_id(60), 0.1),
                self.maybe(self.pick(PRICES), 0.1),
                self.maybe(self.pick(WEIGHTS), 0.1),
            )
            for key in self.ids(400)
        ]
        return self.redelivered(rows)

    def access_log(self):
        def make_target():
            column = self.pick(["status", "completed_at", "total_price", None])
            return self.maybe({"table_name": self.pick(TABLES), "column_name": column})

        rows = [
            (
                key,
                self.near("2026-06-02", "2026-06-03", "2026-06-03 12:07"),
                f"user {self.some_id(8)}",
                self.pick(VERBS),
                self.pick(["logistics", "analytics", "sales", "Sales", None]),
                self.maybe(
                    [make_target() for _ in range(self.pick([0, 1, 1, 1, 2, 3]))]
                ),
            )
            for key in self.ids(1500)
        ]
        return self.redelivered(rows)

    def image_uploads(self):
        def make_broker_position():
            return {
                "topic": self.pick(["a", "a", "b", None]),
                "partition_no": self.pick([0, 0, 1, None]),
                "offset_no": self.maybe(self.pick([*range(30), 2**40])),
            }

        rows = [
            (
                key,
                f"photo {self.some_id(20)}",
                self.maybe(self.some_id(9)),
                self.pick(["api", "broker", "API"]),
                self.near(
                    "2026-06-28", "2026-06-30 12:00", "2026-07-03", "2026-07-07 12:00"
                ),
                self.near("2026-07-03", "2026-07-04"),
                self.pick(CONTENT_TYPES),
                self.pick(CONTENTS),
                self.maybe(make_broker_position()),
            )
            for key in self.ids(300)
        ]
        return self.redelivered(rows)

    def image_attempts(self):
        rows = [
            (
                key,
                self.some_id(305),
                self.near("2026-06-30 12:00", "2026-07-03", "2026-07-04", "2026-07-09"),
                self.maybe(self.near("2026-07-03", "2026-07-04")),
                self.pick(["ok", "ok", "error", "OK", None]),
                self.pick(["timeout", "", None]),
            )
            for key in self.ids(1000)
        ]
        return self.redelivered(rows)


def write_tables(output_dir, rows_by_table):
    """Write each table's rows to a Parquet file in ``output_dir`` and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(name, rows), Path(output_dir) / f"{name}.parquet")
    return str(output_dir)
