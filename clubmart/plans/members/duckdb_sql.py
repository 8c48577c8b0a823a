"""DuckDB SQL reference implementations of the member queries, used by the tests."""

from clubmart.plans.applications.duckdb_sql import build_ascii_lower_sql

MEMBER_LOOKUP = """
SELECT * FROM members WHERE membership_id IN (SELECT membership_id FROM basket_lines)
"""

MEMBERSHIP_ID_COLLISIONS = """
SELECT membership_id, count(*) AS member_count, min(member_id) AS lowest_member_id,
    count(DISTINCT email) AS distinct_emails
FROM members GROUP BY membership_id HAVING count(*) > 1
"""

MEMBER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT member_id, 'email ' || {build_ascii_lower_sql("email")} AS contact FROM members WHERE email <> ''
    UNION ALL
    SELECT member_id, 'mobile ' || mobile_no FROM members WHERE mobile_no NOT IN ('', '00000000')
), to_first AS (
    SELECT member_id AS a, min(member_id) OVER (PARTITION BY contact) AS b FROM contacts
), links AS (
    SELECT a, b FROM to_first UNION SELECT b, a FROM to_first
), reached(origin, member_id) AS (
    SELECT member_id, member_id FROM members
    WHERE member_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = member_id WHERE b > origin
), clusters AS (
    SELECT member_id, min(origin) AS cluster_id FROM reached GROUP BY member_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

MASKED_MEMBERS = """
SELECT member_id, year(date_of_birth)::int AS birth_year, above_18,
    '***' || regexp_extract(email, '@[^@]*$') AS email_masked,
    '******' || right(mobile_no, 2) AS mobile_masked, loaded_at
FROM members
"""

MERGE_DUPLICATE_MEMBERS = """
WITH mapping AS (
    SELECT member_id, if(email = '', member_id, min(member_id) OVER (
        PARTITION BY membership_id, date_of_birth,
            translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )) AS kept FROM members
)
SELECT m.member_id, membership_id, email, count(DISTINCT mapping.member_id) - 1 AS merged_records,
    count(transaction_id) AS purchase_count, coalesce(sum(total_price), 0) AS total_spent
FROM members m JOIN mapping ON kept = m.member_id
LEFT JOIN purchases p ON p.member_id = mapping.member_id
GROUP BY m.member_id, membership_id, email
"""
