"""DuckDB reference SQL used to verify the application queries in tests."""

_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def build_trim_sql(column: str) -> str:
    """Build a SQL expression that trims whitespace from a column and replaces null with ''."""
    return f"regexp_replace(coalesce({column}, ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def build_ascii_lower_sql(expr: str) -> str:
    """Build a SQL expression that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


CLEANED = rf"""
WITH tokenised AS (
    SELECT *,
        list_filter(regexp_split_to_array(name, '{_SPACE}+'), lambda t: t <> '') AS tokens,
        list_transform(tokens, lambda t: rtrim({build_ascii_lower_sql("t")}, '.')) AS words,
        {build_trim_sql("date_of_birth")} AS typed,
        list_transform(regexp_split_to_array(typed, '[/-]'), lambda p: try_cast(p AS int)) AS parts
    FROM applications
), located AS (
    SELECT *,
        list_min([i FOR i IN range(1, len(words) + 1)
                  IF words[i] NOT IN ('mr', 'mrs', 'ms', 'miss', 'dr')]) AS first_at,
        list_max([i FOR i IN range(1, len(words) + 1) IF words[i] NOT IN
                  ('md', 'dds', 'dvm', 'phd', 'jr', 'sr', 'ii', 'iii', 'iv', 'v')]) AS last_at,
        CASE WHEN regexp_full_match(typed, '\d{{4}}(-\d\d?-|/\d\d?/)\d\d?') THEN parts
             WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{{4}}')
                 THEN [parts[3], parts[1], parts[2]]
             WHEN regexp_full_match(typed, '\d\d?-\d\d?-\d{{4}}') THEN list_reverse(parts)
        END AS ymd
    FROM tokenised
), checked AS (
    SELECT application_id, drop_hour, landed_at, name AS raw_name, typed,
        CASE WHEN last_at > first_at THEN tokens[first_at] END AS given_name,
        CASE WHEN last_at > first_at
             THEN array_to_string(tokens[first_at + 1:last_at], ' ') END AS family_name,
        CASE WHEN ymd[1] > 0 THEN try(make_date(ymd[1], ymd[2], ymd[3])) END AS born,
        printf('%04d%02d%02d', year(born), month(born), day(born)) AS birthday,
        coalesce(born <= DATE '2004-01-01', false) AS above_18,
        coalesce(instr(located.email, '@') > 1 AND right(located.email, 4) IN ('.com', '.net'),
                 false) AS valid_email,
        regexp_full_match({build_trim_sql("located.mobile_no")}, '[0-9]{{8}}') AS valid_mobile,
        {build_trim_sql("located.email")} AS email,
        {build_trim_sql("located.mobile_no")} AS mobile_no
    FROM located
), cleaned AS (
    SELECT *,
        coalesce(given_name, '') AS first_name,
        coalesce(family_name, '') AS last_name,
        coalesce(birthday, typed) AS date_of_birth,
        concat_ws(',',
            CASE WHEN given_name IS NULL THEN 'name' END,
            CASE WHEN born IS NULL THEN 'birthday' WHEN NOT above_18 THEN 'under_18' END,
            CASE WHEN NOT valid_mobile THEN 'mobile' END,
            CASE WHEN NOT valid_email THEN 'email' END) AS reasons,
        reasons = '' AS success,
        CASE WHEN success THEN family_name || '_' || left(sha256(birthday), 5) END AS membership_id
    FROM checked
)
"""

_FIELDS = "first_name, last_name, email, date_of_birth, mobile_no, above_18"

_VERDICT = """
    successful / nullif(successful + unsuccessful, 0) AS success_ratio,
    CASE WHEN successful + unsuccessful = 0 THEN 'empty'
         WHEN 50 * successful < successful + unsuccessful THEN 'low_ratio'
         ELSE 'passed' END AS verdict
"""

SPLIT_APPLICANT_NAMES = f"""{CLEANED}
SELECT application_id, given_name AS first_name, family_name AS last_name FROM cleaned
"""

PARSE_BIRTHDAYS = f"{CLEANED} SELECT application_id, birthday, above_18 FROM cleaned"

VALIDATE_CONTACTS = f"""{CLEANED}
SELECT application_id, email, mobile_no, valid_email, valid_mobile FROM cleaned
"""

CLEAN_APPLICATIONS = f"""{CLEANED}
SELECT application_id, {_FIELDS}, success, membership_id FROM cleaned
"""

SUCCESSFUL_APPLICATIONS = f"""{CLEANED}
SELECT application_id, membership_id, {_FIELDS} FROM cleaned WHERE success
"""

UNSUCCESSFUL_APPLICATIONS = f"""{CLEANED}
SELECT application_id, {_FIELDS} FROM cleaned WHERE NOT success
"""

REJECTED_APPLICATIONS_WITH_REASONS = f"""{CLEANED}
SELECT application_id, raw_name, {_FIELDS}, reasons FROM cleaned WHERE NOT success
"""

QUALITY_GATE = f"""{CLEANED}
SELECT count(*) FILTER (success) AS successful, count(*) FILTER (NOT success) AS unsuccessful,
    {_VERDICT}
FROM cleaned
"""

HOURLY_QUALITY_GATE = f"""{CLEANED}, hourly AS (
    SELECT date_trunc('hour', drop_hour) AS hour_start, success FROM cleaned
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
)
SELECT hour_start,
    count(*) FILTER (success) AS successful, count(*) FILTER (NOT success) AS unsuccessful,
    {_VERDICT}
FROM hours LEFT JOIN hourly USING (hour_start)
GROUP BY hour_start
"""

DATE_FORMAT_PROFILE = rf"""
WITH dates AS (
    SELECT separator, typed,
        try_cast(split_part(typed, separator, 1) AS int) AS first_number,
        try_cast(split_part(typed, separator, 2) AS int) AS second_number
    FROM (VALUES ('/'), ('-')) AS separators(separator)
    LEFT JOIN (SELECT {build_trim_sql("date_of_birth")} AS typed FROM applications)
        ON regexp_full_match(typed, concat_ws(separator, '\d\d?', '\d\d?', '\d{{4}}'))
)
SELECT separator, count(typed) AS year_last_dates,
    count(*) FILTER (first_number > 12) AS first_over_12,
    count(*) FILTER (second_number > 12) AS second_over_12,
    count(*) FILTER (first_number <= 12 AND second_number <= 12) AS ambiguous,
    CASE WHEN first_over_12 > second_over_12 THEN 'day_first'
         WHEN first_over_12 < second_over_12 THEN 'month_first' ELSE 'unknown' END AS reading
FROM dates GROUP BY separator
"""

REJECTION_REASON_MIX = f"""{CLEANED}, per_rule AS (
    SELECT timezone('UTC', drop_hour)::date AS drop_date, reasons,
        unnest(['name', 'birthday', 'under_18', 'mobile', 'email']) AS reason
    FROM cleaned
)
SELECT drop_date, reason,
    count(*) FILTER (list_contains(string_split(reasons, ','), reason)) AS failed,
    count(*) FILTER (reasons = reason) AS failed_alone,
    failed / count(*) AS failed_share
FROM per_rule GROUP BY drop_date, reason
"""

REAPPLICATION_FUNNEL = f"""{CLEANED}, numbered AS (
    SELECT {build_ascii_lower_sql("email")} AS email_key, success,
        row_number() OVER (PARTITION BY email_key ORDER BY drop_hour, application_id) AS try_no
    FROM cleaned WHERE email <> ''
)
SELECT email_key, count(*) AS tries, count(*) FILTER (success) AS successes,
    min(try_no) FILTER (success) AS first_success_try,
    email_key IN (SELECT {build_ascii_lower_sql(build_trim_sql("email"))} FROM members) AS already_member
FROM numbered GROUP BY email_key
"""

BACKFILL_APPLICATION_HOURS = f"""{CLEANED}
SELECT application_id, strftime(timezone('UTC', drop_hour), '%Y%m%d_%H%M%S') AS run_stamp,
    CASE WHEN success THEN 'successful' ELSE 'unsuccessful' END AS outcome, membership_id
FROM cleaned
WHERE landed_at < drop_hour + INTERVAL 1 HOUR OR timezone('UTC', drop_hour)::date = '2026-07-03'
"""
