"""Batch job that splits a directory of applications into successful and unsuccessful outputs."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    when,
)

from clubmart.functions.amounts import or_zero
from clubmart.functions.times import format_run_stamp
from clubmart.operators.frames import union_all
from clubmart.plans.applications.cleaning import (
    DEFAULT_RULES,
    RAW_FIELDS,
    SUCCESSFUL_FIELDS,
    UNSUCCESSFUL_FIELDS,
    ApplicationRules,
    clean_applications,
    successful_applications,
    unsuccessful_applications,
)
from clubmart.plans.applications.quality import count_outcomes
from clubmart.scratch import materialize
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.csv_folder import (
    CsvFolder,
    drop_header_rows,
    field_named,
    read_csv,
    write_csv,
)

OUTCOMES = {
    "successful": successful_applications,
    "unsuccessful": unsuccessful_applications,
}


class RunSummary(NamedTuple):
    """A run's stamp and the number of rows it wrote for each outcome."""

    run_stamp: str
    successful: int
    unsuccessful: int


def parse_application_rows(csv_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the application fields from each data row using its source file's header."""
    fields = (field_named(name).alias(name) for name in RAW_FIELDS)
    return drop_header_rows(csv_df).select(*passthrough_columns, *fields)


def read_application_files(
    spark: SparkSession, input_dir: str, multi_line: bool = True
) -> DataFrame:
    """Read all application files in a directory into one raw DataFrame, keeping duplicates."""
    return parse_application_rows(
        CsvFolder(spark, input_dir, multi_line).rows(), "file_path"
    )


def get_outcome_path(output_dir: str, outcome: str, run_stamp: str) -> str:
    """Return the output directory for the given outcome and run."""
    if not re.fullmatch(r"[\w-]+", run_stamp):
        raise ValueError(
            f"A run stamp may hold only letters, digits, '_' and '-': {run_stamp!r}"
        )
    return f"{output_dir}/{outcome}/applications_{outcome}_{run_stamp}"


def format_outcome_output(cleaned_df: DataFrame, outcome: str, *keys: str) -> DataFrame:
    """Select an outcome's rows and columns, formatting above_18 as 'True' or 'False' for CSV."""
    above_18_text = expr("IF(above_18, 'True', 'False')")
    return OUTCOMES[outcome](cleaned_df, *keys).withColumn("above_18", above_18_text)


def list_completed_run_stamps(
    spark: SparkSession, output_dir: str, outcome: str
) -> list[str]:
    """List the run stamps whose output for ``outcome`` has a ``_SUCCESS`` marker."""
    pattern = f"applications_{outcome}_*/_SUCCESS"
    markers = filesystem.list_matching_paths(spark, f"{output_dir}/{outcome}", pattern)
    return [marker.split("/")[0].split("_", 2)[2] for marker in markers]


def extract_run_stamp(path: Column | str) -> Column:
    """Extract the run stamp from an output file path."""
    return regexp_extract(path, r"applications_(?:un)?successful_([^/]+)/[^/]+\z", 1)


def read_outcomes(
    spark: SparkSession, output_dir: str, run_stamp: str | None = None
) -> DataFrame:
    """Read both outputs of a run into one DataFrame with an ``outcome`` column.

    If no run is specified, read all completed outputs and add a ``run_stamp`` column.
    """

    def read_outcome(outcome: str, columns: Sequence[str]) -> DataFrame:
        run_stamps = (
            [run_stamp]
            if run_stamp
            else list_completed_run_stamps(spark, output_dir, outcome)
        )
        paths = [get_outcome_path(output_dir, outcome, stamp) for stamp in run_stamps]
        run_columns = (
            []
            if run_stamp
            else [extract_run_stamp("_metadata.file_path").alias("run_stamp")]
        )
        return read_csv(spark, paths, columns).select(
            *run_columns, lit(outcome).alias("outcome"), "*"
        )

    outcome_dfs = [
        read_outcome("successful", SUCCESSFUL_FIELDS),
        read_outcome("unsuccessful", UNSUCCESSFUL_FIELDS),
    ]
    return union_all(outcome_dfs).withColumn(
        "above_18", col("above_18").cast("boolean")
    )


def process_application_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_stamp: str | None = None,
    rules: ApplicationRules = DEFAULT_RULES,
    multi_line: bool = True,
) -> RunSummary:
    """Validate every application in a directory and write both outcomes under one run stamp.

    ``run_stamp`` defaults to the current UTC time. The input is parsed once, before any output is
    written, so the two outputs and the counts are always consistent.
    """
    run_stamp = run_stamp or format_run_stamp()
    output_paths = {
        outcome: get_outcome_path(output_dir, outcome, run_stamp)
        for outcome in OUTCOMES
    }
    cleaned_df = clean_applications(
        read_application_files(spark, input_dir, multi_line), rules
    )
    cleaned_df = materialize(cleaned_df.select(*SUCCESSFUL_FIELDS, "success"))
    write_jobs = [
        partial(
            write_csv, format_outcome_output(cleaned_df, outcome), output_paths[outcome]
        )
        for outcome in OUTCOMES
    ]
    counts, *_ = run_concurrently(
        spark, [count_outcomes(cleaned_df).first, *write_jobs]
    )
    return RunSummary(run_stamp, *counts)


def report_header_drift(
    spark: SparkSession, input_dir: str, rules: ApplicationRules = DEFAULT_RULES
) -> DataFrame:
    """Report the missing columns and the file, record and success counts for each CSV header."""
    csv_folder = CsvFolder(spark, input_dir)
    missing_columns = [
        when(~array_contains("header", name), name) for name in RAW_FIELDS
    ]
    raw_df = csv_folder.rows().select(
        "file_path",
        array_join("header", ",").alias("header"),
        concat_ws(",", *missing_columns).alias("missing_columns"),
        (col("position") > 0).alias("is_record"),
        *(field_named(name).alias(name) for name in RAW_FIELDS),
    )
    file_counts_df = (
        clean_applications(raw_df, rules)
        .groupBy("file_path", "header", "missing_columns")
        .agg(
            count_if("is_record").alias("records"),
            count_if(col("is_record") & col("success")).alias("successful"),
        )
    )
    return (
        csv_folder.files()
        .join(file_counts_df, "file_path", "left")
        .fillna({"header": "", "missing_columns": ",".join(RAW_FIELDS)})
        .groupBy("header")
        .agg(
            count("*").alias("files"),
            or_zero(F.sum("records")).alias("records"),
            or_zero(F.sum("successful")).alias("successful"),
            F.min("missing_columns").alias("missing_columns"),
        )
    )
