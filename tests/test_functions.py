"""Test the name, birthday, contact and time column functions. All personal data is synthetic."""

import hashlib
import sys
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from clubmart.functions import birthdays, contacts, names, text, times
from clubmart.functions.times import utc
from tests.support import make_df, collect_rows


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to the inputs and return a dict of input to result."""
    df = make_df(spark, f"value {data_type}", zip(inputs))
    results = collect_rows(df.select(column_fn(col("value")).alias("result")))
    return {value: result for value, (result,) in zip(inputs, results)}


def name_parts(name):
    return array(*names.split_name(names.strip_name_titles(name)))


def test_names_are_stripped_of_titles_and_split_after_first_word(spark):
    invalid = [
        None,
        "",
        " \t",
        "Cher",
        "Dr. Who",
        "Malcolm V",
        "Dr. MD",
        "mrs",
        "Jr Sr",
    ]
    expected = {
        "Ada Tan": ("Ada", "Tan"),
        "Miss Ada Tan III": ("Ada", "Tan"),
        "MR dr.. Bo Li jr PhD": ("Bo", "Li"),
        "\u3000Ana\tde\xa0 la\x1cCruz\n": ("Ana", "de la Cruz"),
        "Bo Li, Jr.": ("Bo", "Li,"),
        "Prof. Bo Li": ("Prof.", "Bo Li"),
        "Mr.Bo Li": ("Mr.Bo", "Li"),
        "Drew Ivy": ("Drew", "Ivy"),
        "Md Dr Jr Ms": ("Md", "Dr Jr Ms"),
        "Bo Li İİ": ("Bo", "Li İİ"),
        "Dr " * 20_000 + "Bo Li" + " jr." * 20_000: ("Bo", "Li"),
    } | dict.fromkeys(invalid, (None, None))
    assert evaluate(spark, name_parts, list(expected)) == expected


def test_title_lists_are_configurable(spark):
    def strip_titles(name):
        return names.strip_name_titles(name, honorifics=["prof"], suffixes=[])

    assert evaluate(spark, strip_titles, ["Prof. Dr Li Jr"]) == {
        "Prof. Dr Li Jr": "Dr Li Jr"
    }


def test_unicode_whitespace_handling_matches_python(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + [
        "\ufeff",
        chr(sys.maxunicode),
    ]
    samples = [f"{char}a{char}{char}b{char}" for char in characters]
    assert evaluate(spark, text.normalize_text, samples) == {
        s: s.strip() for s in samples
    }
    assert evaluate(spark, text.single_spaced, samples) == {
        s: " ".join(s.split()) for s in samples
    }


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    samples=st.lists(st.text(max_size=8) | st.text("AZaz@İK", max_size=4), min_size=40)
)
def test_only_ascii_letters_are_lowercased(spark, samples):
    expected = {sample: sample.encode().lower().decode() for sample in samples}
    assert evaluate(spark, text.ascii_lower, samples) == expected


def test_parse_birthday_accepts_only_four_default_formats(spark):
    invalid = [
        *[
            None,
            "",
            "n/a",
            "19900405",
            "1990-02-30",
            "1900-02-29",
            "27/02/1974",
            "02-27-1974",
        ],
        *[
            "0000-01-01",
            "90-04-05",
            "1990-001-05",
            "1990-04/05",
            "1990-04-05\n1",
            "١٩٩٠-04-05",
        ],
    ]
    april_fifth = [
        "1990-04-05",
        "1990/4/5",
        "04/05/1990",
        "5-4-1990",
        "\xa01990-04-05\n",
    ]
    expected = {
        **dict.fromkeys(april_fifth, "19900405"),
        "29-02-2000": "20000229",
        "1582-10-10": "15821010",
        "1/1/0001": "00010101",
        "9999-12-31": "99991231",
        **dict.fromkeys(invalid),
    }

    def parse_and_format(raw):
        return times.format_compact_date(birthdays.parse_birthday(raw))

    assert evaluate(spark, parse_and_format, list(expected)) == expected


def test_birthday_formats_are_configurable_but_must_be_complete(spark):
    parsed = evaluate(
        spark, lambda raw: birthdays.parse_birthday(raw, ["D.M.Y"]), ["5.4.1990"]
    )
    assert parsed == {"5.4.1990": date(1990, 4, 5)}
    with pytest.raises(ValueError, match="one D"):
        birthdays.parse_birthday(col("typed"), ["Y-M"])


def test_compact_dates_have_exactly_eight_digits(spark):
    invalid = [
        "1990045",
        "199004055",
        "19900230",
        "00000101",
        "1990-4-5",
        " 19900405",
        "",
        None,
    ]
    expected = {"19900405": date(1990, 4, 5)} | dict.fromkeys(invalid)
    assert evaluate(spark, birthdays.parse_compact_date, list(expected)) == expected


@pytest.mark.parametrize(
    "day", ["2022-01-01", "2022-02-28", "2022-03-01", "2024-02-29"]
)
def test_ages_count_completed_years_with_leap_days_as_first_of_march(spark, day):
    day = date.fromisoformat(day)
    birth_dates = [date(2003, 12, 1) + timedelta(days) for days in range(900)] + [
        date.min,
        date.max,
    ]
    ages = {
        b: day.year - b.year - ((b.month, b.day) > (day.month, day.day))
        for b in birth_dates
    }

    def build_age_struct(birthday):
        return struct(
            birthdays.age_on(birthday, day), birthdays.is_of_age(birthday, day)
        )

    expected = {birthday: (age, age >= 18) for birthday, age in ages.items()}
    assert evaluate(
        spark, build_age_struct, [*birth_dates, None], "date"
    ) == expected | {None: (None, False)}


def test_mobile_numbers_are_eight_ascii_digits(spark):
    invalid = [
        "1234567",
        "123456789",
        "1234 5678",
        "+1234567",
        "1234567a",
        "１２３４５６７８",
        "",
        None,
    ]
    expected = dict.fromkeys(["00000001", " 12345678\n"], True) | dict.fromkeys(
        invalid, False
    )
    assert evaluate(spark, contacts.valid_mobile, list(expected)) == expected


def test_emails_are_validated_without_normalization(spark):
    valid = ["a@x.com", "a@x.net", "a@.com", "a@b@c.net", " @x.com", "a\n@\n.com"]
    invalid = [
        "@x.com",
        "@a@x.com",
        "a@x.org",
        "a@x.COM",
        "a@x.com ",
        "a@x.com\n",
        "a.com",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, contacts.valid_email, list(expected)) == expected


def test_membership_ids_hash_the_birthday(spark):
    def build_id(birthday):
        return names.membership_id(lit("de Li"), birthday)

    digest = hashlib.sha256(b"19900405").hexdigest()
    assert evaluate(spark, build_id, ["19900405"]) == {
        "19900405": f"de Li_{digest[:5]}"
    }


def test_masking_keeps_only_email_domain_and_last_two_mobile_digits(spark):
    emails = {"ada@b@X.com": "***@X.com", "ada": "***", "ada@": "***@", "": "***"}
    assert evaluate(spark, contacts.mask_email, list(emails)) == emails
    mobiles = {"12345678": "******78", "7": "******7"}
    assert evaluate(spark, contacts.mask_mobile, list(mobiles)) == mobiles


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    strings = [
        "1969-12-31 23:59:59.999999",
        "2026-03-01",
        "2026-03-08 05:45",
        "2026-11-01 04:00:01",
    ]
    timestamps = [utc(ts) for ts in strings]

    def extract_time_parts(ts_col):
        extractors = times.utc_hour, times.utc_date, times.utc_month, times.run_stamp
        return struct(*(extract(ts_col) for extract in extractors))

    results = evaluate(spark, extract_time_parts, timestamps, "timestamp")
    for ts, (hour, day, month, stamp) in results.items():
        assert hour == ts.replace(minute=0, second=0, microsecond=0)
        assert (day, month) == (ts.date(), ts.date().replace(day=1))
        assert stamp == times.format_run_stamp(ts)
        assert times.parse_run_stamp(stamp) == ts.replace(microsecond=0)


def test_run_stamp_supports_custom_time_zone(spark):
    def format_local_stamp(ts_col):
        return times.run_stamp(ts_col, "Asia/Singapore")

    stamps = evaluate(spark, format_local_stamp, ["2026-06-30 17:05:09"], "timestamp")
    assert list(stamps.values()) == ["20260701_010509"]
