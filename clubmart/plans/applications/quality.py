"""Data quality gate and rejection reports for applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    find_in_set,
    inline,
    lit,
    split,
    struct,
    try_divide,
    when,
)

from clubmart.functions.text import ascii_lower, normalize_text
from clubmart.functions.times import utc_date, utc_hour
from clubmart.operators.frames import fill_zeros
from clubmart.operators.ordered import OrderedRows
from clubmart.operators.periods import HOUR, fill_gaps
from clubmart.plans.applications.cleaning import REASONS

# A lower success ratio in a batch suggests malformed input, such as a renamed column.
MIN_SUCCESS_RATIO = 0.02

PASSED = "passed"
DATE_SEPARATORS = ("/", "-")


class QualityGateError(RuntimeError):
    """Raised for empty or low-success-ratio batches. ``failures`` holds their verdict rows."""

    def __init__(self, failures: list):
        super().__init__(
            f"{len(failures)} batch(es) failed the gate. The latest: {failures[-3:]}"
        )
        self.failures = failures


def count_outcomes(cleaned_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count successful and unsuccessful applications, overall or per group."""
    return cleaned_df.groupBy(*group_cols).agg(
        count_if("success").alias("successful"),
        count_if(~col("success")).alias("unsuccessful"),
    )


def quality_gate(
    counts_df: DataFrame, min_ratio: float = MIN_SUCCESS_RATIO
) -> DataFrame:
    """Add success_ratio and a verdict of 'empty', 'low_ratio' or 'passed' to outcome counts."""
    ratio = try_divide("successful", col("successful") + col("unsuccessful"))
    verdict = (
        when(ratio.isNull(), "empty")
        .when(ratio < min_ratio, "low_ratio")
        .otherwise(PASSED)
    )
    return counts_df.withColumns({"success_ratio": ratio, "verdict": verdict})


def enforce_quality_gate(verdicts_df: DataFrame) -> None:
    """Raise ``QualityGateError`` if any batch failed. ``verdicts_df`` has one row per batch."""
    if failures := verdicts_df.filter(col("verdict") != PASSED).collect():
        raise QualityGateError(sorted(failures))


def hourly_quality_gate(
    cleaned_df: DataFrame, min_ratio: float = MIN_SUCCESS_RATIO
) -> DataFrame:
    """Evaluate the gate hourly from the first ``drop_hour`` to the last, including empty hours."""
    counts_df = count_outcomes(cleaned_df, utc_hour("drop_hour").alias("hour_start"))
    filled_df = fill_zeros(
        fill_gaps(counts_df, "hour_start", HOUR), "successful", "unsuccessful"
    )
    return quality_gate(filled_df, min_ratio)


def date_format_profile(raw_df: DataFrame) -> DataFrame:
    """Infer, per separator, whether year-last birth dates are day-first or month-first.

    A value above 12 cannot be a month, so the position with more such values is taken as the day.
    """
    date_str = col("typed")
    parts = split(date_str, "[/-]")
    dates_df = (
        raw_df.select(normalize_text("date_of_birth").alias("typed"))
        .filter(date_str.rlike(r"\A[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}\z"))
        .withColumns(
            {"first": parts[0].cast("int") > 12, "second": parts[1].cast("int") > 12}
        )
    )

    def build_separator_stats(separator: str) -> Column:
        has_sep = date_str.contains(separator)
        first_gt_12 = col("first")
        second_gt_12 = col("second")
        return struct(
            lit(separator).alias("separator"),
            count_if(has_sep).alias("year_last_dates"),
            count_if(has_sep & first_gt_12).alias("first_over_12"),
            count_if(has_sep & second_gt_12).alias("second_over_12"),
            count_if(has_sep & ~first_gt_12 & ~second_gt_12).alias("ambiguous"),
        )

    diff = col("first_over_12") - col("second_over_12")
    date_order = (
        when(diff > 0, "day_first").when(diff < 0, "month_first").otherwise("unknown")
    )
    return (
        dates_df.agg(
            array(*map(build_separator_stats, DATE_SEPARATORS)).alias("evidence")
        )
        .select(inline("evidence"))
        .withColumn("reading", date_order)
    )


def rejection_reason_mix(cleaned_df: DataFrame) -> DataFrame:
    """Count, per day and rule, the applications that fail the rule and those that fail no other."""
    counts_df = cleaned_df.groupBy(
        utc_date("drop_hour").alias("drop_date"), "reasons"
    ).count()

    def count_applications(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    failed_count = count_applications(find_in_set("reason", "reasons") > 0)
    return (
        counts_df.withColumn("reason", explode(lit(list(REASONS))))
        .groupBy("drop_date", "reason")
        .agg(
            failed_count.alias("failed"),
            count_applications(col("reason") == col("reasons")).alias("failed_alone"),
            (failed_count / F.sum("count")).alias("failed_share"),
        )
    )


def reapplication_funnel(cleaned_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Aggregate application attempts per email address and flag existing members."""
    email_key = ascii_lower("email").alias("email_key")
    order_cols = ["drop_hour", "application_id"]
    attempts_df = cleaned_df.filter("email != ''").select(
        email_key, *order_cols, "success"
    )
    applicants_df = (
        OrderedRows.of(
            attempts_df,
            order_cols,
            by=["email_key"],
            probe=cleaned_df.select(email_key),
        )
        .with_running_sums({"try_no": lit(1)})
        .result()
        .groupBy("email_key")
        .agg(
            count("*").alias("tries"),
            count_if("success").alias("successes"),
            F.min(when(col("success"), col("try_no"))).alias("first_success_try"),
        )
    )
    normalized_df = members_df.withColumn("email", normalize_text("email"))
    member_emails_df = normalized_df.groupBy(email_key).agg(
        lit(True).alias("already_member")
    )
    return applicants_df.join(member_emails_df, "email_key", "left").fillna(
        False, "already_member"
    )
