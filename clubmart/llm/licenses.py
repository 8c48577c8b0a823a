"""Licence detection for each file in a directory tree, using only built-in DataFrame functions.

Passages containing licence keywords are matched to templates by sparse TF-IDF cosine similarity,
computed with a join on terms. A file that declares no licence inherits one from the nearest
ancestor directory with a licence file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from clubmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from clubmart.operators.joins import lookup_join
from clubmart.scratch import scratch_table, staging_area
from clubmart.sources.tables import literal_table

MIN_SIMILARITY = 0.75
UNKNOWN = "LicenseRef-Unknown"

_LICENSE_FILE = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/]*|\.(?:txt|md|rst|lesser))?\z"
)
# Every licence declaration, once lowercased, contains at least one of these.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "public domain",
    " under ",
    "cc by",
    "cc0",
)
_TERM = r"\p{L}[\p{L}\p{N}]*+|\p{N}++(?:\.\p{N}++)?"
# A line containing only whitespace and comment markers.
_BLANK_LINE = r"\n[ \t\r#*/;%!<>=-]*+(?=\n)"
_FIRST_LINE_OF_CODE = r"(?m)^[ \t]*+(?![#*/;%]|--|<!|$)"
_COPYRIGHT_HOLDER = r"copyright\s*+(?:\(c\)|©|\d{4})(?:(?!all rights|licen|released|distributed)[^\n]){0,200}+"
_SPDX_TAG = r"(spdx)-license-identifier|-only\b|-or-later\b"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, slash-separated ``path``, ``text``).

    Returns ``doc_id``, ``path`` and:

    - ``stated``: the sorted licences declared anywhere in the file's own text;
    - ``license`` and ``similarity``: the file's best match, falling back to its nearest licence
      file. A licence grant outranks a bare "all rights reserved"; ties are broken alphabetically;
    - ``origin``: ``license_file``, ``header``, ``inherited`` or ``none``;
    - ``license_path``: the file in which the licence was found.

    A licence file that matches no template resolves to ``UNKNOWN`` instead of falling back to an
    ancestor directory. Null or empty text declares no licence, and rows without a path are excluded
    from inheritance. All rows are returned, including duplicates. Other columns are ignored.
    """
    spark = files.sparkSession
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    prepared_df = files.select(
        monotonically_increasing_id().alias("file_no"),
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        lower("text").alias("text"),
    )
    with staging_area(spark) as stage:
        prepared_df = stage(
            prepared_df.withColumn("passages", _candidate_passages()).drop("text")
        )
        matches_df = _match_templates(
            prepared_df,
            _build_inverted_index(spark, templates),
            len(templates),
            min_similarity,
        )
        declared_df = scratch_table(
            _get_declared_licenses(
                prepared_df.drop("passages").join(matches_df, "file_no", "left")
            )
        )
        inherited_df = scratch_table(
            _find_nearest_license_files(
                declared_df, stage(_get_directory_licenses(declared_df))
            )
        )

    resolved_match = coalesce("own", "inherited")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    return lookup_join(declared_df, inherited_df, "directory", "left").select(
        "doc_id",
        "path",
        "stated",
        resolved_match.license.alias("license"),
        (-resolved_match.distance).alias("similarity"),
        origin.alias("origin"),
        resolved_match.path.alias("license_path"),
    )


def _has_license_keyword(text: Column) -> Column:
    return greatest(*(text.contains(keyword) for keyword in _LICENSE_KEYWORDS))


def _candidate_passages() -> Column:
    """Return the lines, paragraphs and header (or whole licence file) with a licence keyword."""
    text = col("text")
    header = when(col("is_license_file"), text).otherwise(
        split(concat(lit("\n"), text), _FIRST_LINE_OF_CODE, 2)[0]
    )
    passages = concat(split(text, "\n"), split(text, _BLANK_LINE), array(header))
    return when(
        _has_license_keyword(text),
        array_distinct(F.filter(passages, _has_license_keyword)),
    )


def _compute_term_frequencies(passages_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each ``term`` in a lowercase ``passage``."""
    cleaned_text = regexp_replace(
        regexp_replace("passage", _COPYRIGHT_HOLDER, " "), _SPDX_TAG, "$1"
    )
    terms = explode(regexp_extract_all(cleaned_text, lit(_TERM), 0)).alias("term")
    sublinear_tf = 1 + log(count("*"))
    return (
        passages_df.select(*keys, terms)
        .groupBy(*keys, "term")
        .agg(sublinear_tf.alias("tf"))
    )


def _idf(doc_frequency: Column, num_templates: int) -> Column:
    return 1 + log((1 + num_templates) / (1 + doc_frequency))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each term's ``idf`` and ``postings`` (its L2-normalised weight in each template)."""
    rows = [
        (index, license_id, text.lower())
        for index, (license_id, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        spark, rows, "template int, license string, passage string"
    )
    weight = col("tf") * col("idf")
    return (
        _compute_term_frequencies(templates_df.coalesce(1), "template", "license")
        .withColumn(
            "idf", _idf(count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn(
            "unit", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )


def _match_templates(
    files_df: DataFrame,
    postings_df: DataFrame,
    num_templates: int,
    min_similarity: float,
) -> DataFrame:
    """Match each passage to its nearest template and aggregate ``stated`` and ``best`` per file."""
    passages_df = files_df.select(
        "file_no", posexplode("passages").alias("passage_no", "passage")
    )
    weight = col("tf") * coalesce("idf", _idf(lit(0), num_templates))
    passage_window = Window.partitionBy("file_no", "passage_no")
    # Better matches sort first. Similarities are rounded so that summation order cannot break ties.
    match = struct(
        (col("license") == ALL_RIGHTS_RESERVED).cast("int").alias("rank"),
        (-col("similarity")).alias("distance"),
        "license",
    )
    return (
        _compute_term_frequencies(
            passages_df.repartition("file_no"), "file_no", "passage_no"
        )
        .join(broadcast(postings_df), "term", "left")
        .withColumn("own_unit", weight / sqrt(F.sum(weight**2).over(passage_window)))
        # Prune early: the vector's norm over indexed terms is an upper bound on cosine similarity.
        .withColumn(
            "reach",
            F.sum(expr("nvl2(idf, own_unit * own_unit, 0)")).over(passage_window),
        )
        .filter(sqrt("reach") >= min_similarity - 1e-6)
        .select("file_no", "passage_no", "own_unit", inline("postings"))
        .groupBy("file_no", "passage_no", "template", "license")
        .agg(F.round(F.sum(col("own_unit") * col("unit")), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("file_no", "passage_no")
        .agg(F.min(match).alias("match"))
        .groupBy("file_no")
        .agg(collect_set("match.license").alias("stated"), F.min("match").alias("best"))
    )


def _get_declared_licenses(matched_df: DataFrame) -> DataFrame:
    unknown_match = expr(
        f"struct(2 AS rank, double(NULL) AS distance, '{UNKNOWN}' AS license)"
    )
    best_match = coalesce("best", when(col("is_license_file"), unknown_match))
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    return matched_df.select(
        "doc_id",
        "path",
        "is_license_file",
        array_join(
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/"
        ).alias("directory"),
        array_sort(coalesce("stated", array())).alias("stated"),
        best_match.withField("path", col("path")).alias("own"),
    )


def _get_directory_licenses(declared_df: DataFrame) -> DataFrame:
    return (
        declared_df.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("own").alias("inherited"))
    )


def _find_nearest_license_files(
    declared_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Find the nearest licence file in each directory or its ancestors, once per directory."""
    segments = split("directory", "/")
    ancestors = transform(
        sequence(lit(0), size(segments)),
        lambda depth: array_join(F.slice(segments, 1, depth), "/"),
    )
    directories_df = (
        declared_df.filter("own IS NULL AND directory IS NOT NULL")
        .select("directory")
        .distinct()
    )
    ancestors_df = scratch_table(directories_df).withColumn(
        "ancestor", explode(ancestors)
    )
    nearest = max_by("inherited", length("ancestor")).alias("inherited")
    return (
        lookup_join(ancestors_df, license_files_df, "ancestor")
        .groupBy("directory")
        .agg(nearest)
    )
