"""Application cleaning and validation. All transformations are row-level, so nothing shuffles."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from clubmart.functions import birthdays, contacts, names
from clubmart.functions.text import normalize_text
from clubmart.functions.times import format_compact_date
from clubmart.operators.constraints import all_reasons

# Columns of the raw application input and of the two outputs.
RAW_FIELDS = ("name", "email", "date_of_birth", "mobile_no")
UNSUCCESSFUL_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "mobile_no",
    "above_18",
)
SUCCESSFUL_FIELDS = ("membership_id", *UNSUCCESSFUL_FIELDS)

REASONS = ("name", "birthday", "under_18", "mobile", "email")


@dataclass(frozen=True)
class ApplicationRules:
    """Parsing and validation rules for applications."""

    honorifics: Sequence[str] = names.HONORIFICS
    suffixes: Sequence[str] = names.SUFFIXES
    birthday_formats: Sequence[str] = birthdays.BIRTHDAY_FORMATS
    age_cutoff: date = birthdays.AGE_CUTOFF
    minimum_age: int = birthdays.MINIMUM_AGE
    email_endings: Sequence[str] = contacts.EMAIL_ENDINGS
    mobile_digits: int = contacts.MOBILE_DIGITS


DEFAULT_RULES = ApplicationRules()


def with_name_parts(
    raw_df: DataFrame, rules: ApplicationRules = DEFAULT_RULES
) -> DataFrame:
    """Add first_name and last_name, both null unless ``name`` has two words excluding titles."""
    stripped_name = names.strip_name_titles("name", rules.honorifics, rules.suffixes)
    first_name, last_name = names.split_name(col("_plain_name"))
    return (
        raw_df.withColumn("_plain_name", stripped_name)
        .withColumns({"first_name": first_name, "last_name": last_name})
        .drop("_plain_name")
    )


def with_birthday(
    raw_df: DataFrame, rules: ApplicationRules = DEFAULT_RULES
) -> DataFrame:
    """Add birthday (YYYYMMDD, or null if ``date_of_birth`` cannot be parsed) and above_18."""
    birth_date = col("_born")
    return (
        raw_df.withColumn(
            "_born", birthdays.parse_birthday("date_of_birth", rules.birthday_formats)
        )
        .withColumns(
            {
                "birthday": format_compact_date(birth_date),
                "above_18": birthdays.is_of_age(
                    birth_date, rules.age_cutoff, rules.minimum_age
                ),
            }
        )
        .drop("_born")
    )


def with_contact_checks(
    raw_df: DataFrame, rules: ApplicationRules = DEFAULT_RULES
) -> DataFrame:
    """Trim email and mobile_no, and add valid_email and valid_mobile based on the raw values."""
    return raw_df.withColumns(
        {
            "valid_email": contacts.valid_email("email", rules.email_endings),
            "valid_mobile": contacts.valid_mobile("mobile_no", rules.mobile_digits),
            "email": normalize_text("email"),
            "mobile_no": normalize_text("mobile_no"),
        }
    )


def clean_applications(
    raw_df: DataFrame, rules: ApplicationRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and validate every application.

    Columns outside ``RAW_FIELDS`` pass through. They are followed by raw_name, the cleaned fields,
    success, membership_id (null unless successful) and reasons (the failed rules, '' if none).
    """
    passthrough_columns = [name for name in raw_df.columns if name not in RAW_FIELDS]
    validated_df = with_contact_checks(
        with_birthday(with_name_parts(raw_df, rules), rules), rules
    )
    failure_conditions = {
        "name": col("first_name").isNull(),
        "birthday": col("birthday").isNull(),
        "under_18": col("birthday").isNotNull() & ~col("above_18"),
        "mobile": ~col("valid_mobile"),
        "email": ~col("valid_email"),
    }
    is_valid = (
        col("valid_mobile")
        & col("valid_email")
        & col("above_18")
        & ~failure_conditions["name"]
    )
    return validated_df.select(
        *passthrough_columns,
        col("name").alias("raw_name"),
        coalesce("first_name", lit("")).alias("first_name"),
        coalesce("last_name", lit("")).alias("last_name"),
        "email",
        coalesce("birthday", normalize_text("date_of_birth")).alias("date_of_birth"),
        "mobile_no",
        "above_18",
        is_valid.alias("success"),
        when(is_valid, names.membership_id("last_name", "birthday")).alias(
            "membership_id"
        ),
        all_reasons(failure_conditions).alias("reasons"),
    )


def successful_applications(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Select successful applications, with the ``keys`` columns before the output fields."""
    return cleaned.filter("success").select(*keys, *SUCCESSFUL_FIELDS)


def unsuccessful_applications(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Select unsuccessful applications, with the ``keys`` columns before the output fields."""
    return cleaned.filter("NOT success").select(*keys, *UNSUCCESSFUL_FIELDS)


def select_rejections_with_reasons(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Select unsuccessful applications with their raw name and all rejection reasons."""
    return cleaned.filter("NOT success").select(
        *keys, "raw_name", *UNSUCCESSFUL_FIELDS, "reasons"
    )
