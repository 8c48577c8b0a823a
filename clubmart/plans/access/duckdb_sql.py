"""DuckDB reference queries used to test the team access jobs."""

from clubmart.plans.fulfilment.duckdb_sql import COMPLETE_PURCHASES

PUBLISH_TEAM_DATASETS = " UNION ALL ".join(
    f"""
    SELECT '{team}' AS team, '{table}' AS table_name, count(*) AS row_count,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) AS column_names
    FROM {table}
    """
    for team, tables in (
        ("logistics", "purchases purchase_lines catalog_items"),
        ("analytics", "members purchases purchase_lines catalog_items"),
        ("sales", "catalog_items"),
    )
    for table in tables.split()
)

AUDITED_REQUESTS = """
WITH requests AS (
    SELECT DISTINCT * FROM access_log WHERE verb NOT IN ('grant', 'revoke')
), held AS (
    SELECT r.log_id, c.role_name
    FROM requests r JOIN access_log c ON c.user_name = r.user_name
    WHERE c.verb IN ('grant', 'revoke') AND (c.logged_at, c.log_id) < (r.logged_at, r.log_id)
    GROUP BY r.log_id, c.role_name HAVING last(c.verb ORDER BY c.logged_at, c.log_id) = 'grant'
), targets AS (
    SELECT log_id, verb, unnest(targets) AS target FROM requests
), judged AS (
    SELECT log_id, EXISTS (
        FROM held WHERE held.log_id = targets.log_id AND CASE role_name
            WHEN 'analytics' THEN verb = 'select' AND target.table_name IS NOT NULL
            WHEN 'sales' THEN verb IN ('select', 'insert', 'update', 'delete')
                AND target.table_name = 'catalog_items'
            WHEN 'logistics' THEN verb = 'select'
                AND target.table_name IN ('purchases', 'purchase_lines', 'catalog_items')
                OR verb = 'update' AND target.table_name = 'purchases'
                AND target.column_name IN ('status', 'completed_at')
        END) AS covered
    FROM targets
)
SELECT log_id, logged_at, user_name, verb, coalesce(bool_and(covered), false) AS allowed
FROM requests LEFT JOIN judged USING (log_id) GROUP BY ALL
"""

AUDIT_ACCESS = f"SELECT * EXCLUDE (logged_at) FROM ({AUDITED_REQUESTS})"

ROLE_MEMBERSHIP_PERIODS = """
WITH turns AS (
    FROM (SELECT DISTINCT * FROM access_log)
    WHERE verb IN ('grant', 'revoke') AND role_name IS NOT NULL
    QUALIFY verb <> lag(verb, 1, 'revoke')
        OVER (PARTITION BY user_name, role_name ORDER BY logged_at, log_id)
)
SELECT log_id AS grant_log_id, user_name, role_name, logged_at AS valid_from,
    lead(logged_at) OVER (PARTITION BY user_name, role_name ORDER BY logged_at, log_id) AS valid_to
FROM turns QUALIFY verb = 'grant'
"""

UNUSED_PRIVILEGES = f"""
WITH holders AS (
    SELECT user_name, role_name FROM access_log WHERE verb IN ('grant', 'revoke')
    GROUP BY user_name, role_name HAVING last(verb ORDER BY logged_at, log_id) = 'grant'
), rights AS (
    SELECT DISTINCT user_name, unnest(CASE role_name
        WHEN 'logistics' THEN ['select', 'update']
        WHEN 'analytics' THEN ['select']
        WHEN 'sales' THEN ['select', 'insert', 'update', 'delete'] END) AS verb
    FROM holders
)
SELECT user_name, verb, count(log_id) AS allowed_requests, max(logged_at) AS last_used_at,
    count(log_id) = 0 AS is_unused
FROM rights LEFT JOIN (FROM ({AUDITED_REQUESTS}) WHERE allowed) USING (user_name, verb)
GROUP BY user_name, verb
"""

AUDIT_COLUMN_CHANGES = " UNION ".join(f"""
    SELECT update_id, '{column}' AS column_name, transaction_id,
        {column}::varchar AS old_value, new_{column}::varchar AS new_value
    FROM purchase_updates JOIN purchases USING (transaction_id) WHERE new_{column} <> {column}
    """ for column in ("member_id", "total_price", "total_weight_kg"))

AUDIT_FULFILMENT_RUN = " UNION ALL ".join(f"""
    SELECT transaction_id, 'update' AS verb, '{column}' AS column_name, true AS allowed
    FROM purchases stored JOIN ({COMPLETE_PURCHASES}) merged USING (transaction_id)
    WHERE stored.{column} IS DISTINCT FROM merged.{column}
    """ for column in ("status", "completed_at"))
