"""Entry points that run the application jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.applications import backfill, cleaning, quality
from clubmart.scratch import new_scratch_path
from clubmart.sources.tables import read_table

BACKFILL_START = "2026-07-03"
BACKFILL_END = "2026-07-04"


def _read_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def _read_cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_applications(_read_raw_applications(spark, data_dir))


def split_applicant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each applicant's name into first and last name, removing titles.

    The membership ID is built from the last name, so honorifics and suffixes must be stripped.
    Returns one row per application; both parts are null if fewer than two words remain.
    """
    names_df = cleaning.with_name_parts(_read_raw_applications(spark, data_dir))
    return names_df.select("application_id", "first_name", "last_name")


def parse_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize birth dates to YYYYMMDD and flag applicants who meet the minimum age.

    Dates arrive in four formats, and the membership ID hashes the canonical one. Returns one row
    per application; an unparseable or invalid date becomes null, with ``above_18`` false.
    """
    parsed_df = cleaning.with_birthday(_read_raw_applications(spark, data_dir))
    return parsed_df.select("application_id", "birthday", "above_18")


def validate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed email addresses and mobile numbers with their validity flags.

    Returns one row per application. A mobile number must have eight digits after trimming, while
    an email address is validated before trimming.
    """
    contacts_df = cleaning.with_contact_checks(_read_raw_applications(spark, data_dir))
    return contacts_df.select(
        "application_id", "email", "mobile_no", "valid_email", "valid_mobile"
    )


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate applications, assigning a membership ID to each successful one.

    Success requires a valid name, an adult's birth date and valid contact details. Rows are not
    deduplicated. Rejected rows keep the values that could be cleaned, with '' for the rest.
    """
    return _read_cleaned_applications(spark, data_dir).select(
        "application_id", *cleaning.UNSUCCESSFUL_FIELDS, "success", "membership_id"
    )


def successful_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted applications with their membership IDs.

    The member load consumes this schema. Applicants with the same last name and birth date get
    the same ID.
    """
    return cleaning.successful_applications(
        _read_cleaned_applications(spark, data_dir), "application_id"
    )


def unsuccessful_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected applications in the unsuccessful output schema.

    Each application appears exactly once across the successful and unsuccessful outputs.
    """
    return cleaning.unsuccessful_applications(
        _read_cleaned_applications(spark, data_dir), "application_id"
    )


def rejected_applications_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected applications with every validation rule they failed.

    Support can tell an applicant what to fix from the comma-separated reasons. The raw name is
    included because cleaning replaces an invalid name with ''.
    """
    return cleaning.select_rejections_with_reasons(
        _read_cleaned_applications(spark, data_dir), "application_id"
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and the quality gate verdict for all applications as one batch.

    Returns a single row. The gate detects missing or systematically malformed input, which the job
    would otherwise process without raising an error.
    """
    return quality.quality_gate(
        quality.count_outcomes(_read_cleaned_applications(spark, data_dir))
    )


def hourly_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and the quality gate verdict for each hour.

    Applications are grouped by ``drop_hour``, even if they arrived late. Empty hours also get a
    row, since the gate must detect missing input.
    """
    return quality.hourly_quality_gate(_read_cleaned_applications(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile year-last birth dates to infer whether they are day-first or month-first.

    Returns one row for slashes and one for dashes. Run this on a new source to verify the
    configured date formats.
    """
    return quality.date_format_profile(_read_raw_applications(spark, data_dir))


def rejection_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily failures for each validation rule.

    Returns five rows per day. Applications that fail only one rule are those that would pass if
    that rule were relaxed or the form were fixed.
    """
    return quality.rejection_reason_mix(_read_cleaned_applications(spark, data_dir))


def reapplication_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application attempts and successes per email address.

    Returns one row per address, ignoring ASCII case. Shows how many attempts applicants need, who
    was accepted more than once and who is already a member.
    """
    members_df = read_table(spark, data_dir, "members")
    return quality.reapplication_funnel(
        _read_cleaned_applications(spark, data_dir), members_df
    )


def backfill_application_hours(
    spark: SparkSession,
    data_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
) -> DataFrame:
    """Write the scheduled hourly outputs, backfill a range of hours and return the result.

    Scheduled runs miss late-arriving data. The backfill loads it for the hours in [start, end) and
    leaves all other hours unchanged. Returns one row per stored application.
    """
    raw_df = _read_raw_applications(spark, data_dir)
    store_dir = new_scratch_path(spark, "application-hours")
    backfill.write_scheduled_outputs(raw_df, store_dir)
    backfill.backfill_hours(raw_df, store_dir, start, end)
    stored_df = backfill.read_hourly_outputs(spark, store_dir)
    return stored_df.select("application_id", "run_stamp", "outcome", "membership_id")
