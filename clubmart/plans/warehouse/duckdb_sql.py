"""DuckDB SQL reference implementations of the warehouse queries, used by the tests."""

from pathlib import Path

_QUANTITY = "quantity::decimal(20, 0)"

RUN_ANALYST_SQL = (
    Path(__file__).with_name("spend_by_manufacturer_and_birth_decade.sql").read_text()
)

TABLE_ROW_COUNTS = """
SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'catalog_items', count(*) FROM catalog_items
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'purchase_lines', count(*) FROM purchase_lines
"""

BUILD_WAREHOUSE = f"""
WITH m AS (
    FROM members WHERE regexp_full_match(mobile_no, '[0-9]{{8}}')
), i AS (
    FROM catalog_items WHERE cost >= 0 AND weight_kg > 0
), p AS (
    FROM purchases SEMI JOIN m USING (member_id)
    WHERE total_price >= 0 AND total_weight_kg >= 0 AND status IN ('pending', 'completed')
), l AS (
    FROM purchase_lines SEMI JOIN p USING (transaction_id) SEMI JOIN i USING (item_id)
    WHERE quantity > 0 AND unit_price >= 0 AND unit_weight_kg > 0
), loaded AS (
    SELECT 'members' AS table_name, count(*) AS loaded_rows FROM m
    UNION ALL SELECT 'catalog_items', count(*) FROM i
    UNION ALL SELECT 'purchases', count(*) FROM p
    UNION ALL SELECT 'purchase_lines', count(*) FROM l
)
SELECT table_name, row_count AS input_rows, loaded_rows, row_count - loaded_rows AS refused_rows
FROM ({TABLE_ROW_COUNTS}) JOIN loaded USING (table_name)
"""

PRICE_BASKETS = f"""
SELECT membership_id, basket_ts, item_name, quantity, item_id, cost, weight_kg,
    {_QUANTITY} * cost AS line_price, {_QUANTITY} * weight_kg AS line_weight_kg
FROM basket_lines JOIN catalog_items USING (item_name)
"""

PRICE_BASKETS_AT_SALE_TIME = f"""
WITH corrections AS (
    FROM item_changes WHERE op = 'update' AND cost >= 0 AND coalesce(weight_kg > 0, true)
    QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT b.membership_id, b.basket_ts, i.item_id, b.quantity, c.change_id,
    coalesce(c.cost, i.cost) AS unit_price, {_QUANTITY} * unit_price AS line_price
FROM basket_lines b JOIN catalog_items i USING (item_name)
ASOF LEFT JOIN corrections c ON c.item_id = i.item_id AND b.basket_ts >= c.changed_at
WHERE b.basket_ts IS NOT NULL
"""

RESOLVE_BASKET_MEMBERS = """
SELECT membership_id, basket_ts, count(*) AS line_count,
    (SELECT min(member_id) FROM members m WHERE m.membership_id = b.membership_id) AS member_id,
    (SELECT count(*) FROM members m WHERE m.membership_id = b.membership_id) AS candidates
FROM basket_lines b GROUP BY membership_id, basket_ts
"""

BUILD_TRANSACTIONS = f"""
WITH unambiguous AS (
    FROM catalog_items QUALIFY count(*) OVER (PARTITION BY item_name) = 1
)
SELECT membership_id, basket_ts,
    any_value((SELECT min(member_id) FROM members m WHERE m.membership_id = b.membership_id))
        AS member_id,
    count(*) AS line_count,
    try_cast(sum({_QUANTITY} * cost) AS decimal(14, 2)) AS total_price,
    try_cast(sum({_QUANTITY} * weight_kg) AS decimal(12, 3)) AS total_weight_kg,
    CASE WHEN basket_ts IS NULL THEN 'missing_time'
         WHEN NOT EXISTS (FROM members m WHERE m.membership_id = b.membership_id)
             THEN 'unknown_member'
         WHEN bool_or(quantity IS NULL OR quantity < 1) THEN 'bad_quantity'
         WHEN count(DISTINCT item_name) < count(*) THEN 'repeated_item'
         WHEN bool_or(item_id IS NULL) THEN 'ambiguous_item'
         WHEN total_price IS NULL OR total_weight_kg IS NULL THEN 'total_overflow' END AS refusal
FROM basket_lines b LEFT JOIN unambiguous USING (item_name)
WHERE item_name IN (SELECT item_name FROM catalog_items)
GROUP BY membership_id, basket_ts
"""

_ACCEPTED_BASKETS = f"""
SELECT *, row_number() OVER (ORDER BY basket_ts, membership_id) + coalesce(greatest(
        (SELECT max(transaction_id) FROM purchases),
        (SELECT max(transaction_id) FROM purchase_lines)
    ), 0) AS transaction_id
FROM ({BUILD_TRANSACTIONS}) WHERE refusal IS NULL
"""

LOAD_BASKET_PURCHASES = f"""
SELECT transaction_id, member_id, basket_ts AS transaction_ts, total_price, total_weight_kg,
    'pending' AS status, NULL::timestamptz AS completed_at
FROM ({_ACCEPTED_BASKETS})
"""

SNAPSHOT_PURCHASE_LINES = f"""
SELECT transaction_id, item_id, quantity, cost AS unit_price, weight_kg AS unit_weight_kg
FROM ({_ACCEPTED_BASKETS})
JOIN basket_lines USING (membership_id, basket_ts) JOIN catalog_items USING (item_name)
"""

CHECK_REQUIRED_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) - count({column}) AS null_rows, null_rows = 0 AS passed
    FROM {table} WHERE {predicate}
    """
    for table, predicate, columns in (
        ("basket_lines", "true", "membership_id basket_ts item_name quantity"),
        ("item_changes", "op = 'insert'", "item_name manufacturer_name cost weight_kg"),
        ("item_changes", "op IN ('update', 'delete', 'discontinue')", "item_id"),
        ("purchase_updates", "true", "transaction_id new_status"),
    )
    for column in columns.split()
)

CHECK_VALUE_DOMAINS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked_values,
        count(*) FILTER (NOT ({column} {rule})) AS violations, violations = 0 AS passed
    FROM {table}
    """
    for table, column, rule in (
        ("members", "mobile_no", "SIMILAR TO '[0-9]{8}'"),
        ("catalog_items", "cost", ">= 0"),
        ("catalog_items", "weight_kg", "> 0"),
        ("purchases", "total_price", ">= 0"),
        ("purchases", "total_weight_kg", ">= 0"),
        ("purchases", "status", "IN ('pending', 'completed')"),
        ("purchase_lines", "quantity", "> 0"),
        ("purchase_lines", "unit_price", ">= 0"),
        ("purchase_lines", "unit_weight_kg", "> 0"),
        ("basket_lines", "quantity", "> 0"),
        ("item_changes", "cost", ">= 0"),
        ("item_changes", "weight_kg", "> 0"),
        ("purchase_updates", "new_total_price", ">= 0"),
        ("purchase_updates", "new_total_weight_kg", ">= 0"),
        ("purchase_updates", "new_status", "IN ('pending', 'completed')"),
    )
)

_ITEM_NAMES = """(
    SELECT item_name, manufacturer_name FROM catalog_items UNION ALL
    SELECT item_name, manufacturer_name
    FROM (SELECT DISTINCT * FROM item_changes) WHERE op = 'insert'
)"""

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(sum(n) FILTER (n > 1), 0)::bigint AS rows_affected
    FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {source})
          WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})
    """
    for name, source, key in (
        ("members", "members", "member_id"),
        ("catalog_items", "catalog_items", "item_id"),
        ("purchases", "purchases", "transaction_id"),
        ("purchase_lines", "purchase_lines", "transaction_id, item_id"),
        ("basket_lines", "basket_lines", "membership_id, basket_ts, item_name"),
        ("item_names", _ITEM_NAMES, "item_name, manufacturer_name"),
    )
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::varchar AS missing_key,
        count(*) AS row_count
    FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, column, parent in (
        ("purchases", "member_id", "members"),
        ("basket_lines", "membership_id", "members"),
        ("purchase_lines", "transaction_id", "purchases"),
        ("purchase_updates", "transaction_id", "purchases"),
        ("purchase_lines", "item_id", "catalog_items"),
        ("item_changes", "item_id", "catalog_items"),
        ("basket_lines", "item_name", "catalog_items"),
    )
)

RECONCILE_TOTALS = f"""
SELECT transaction_id, total_price, sum({_QUANTITY} * unit_price) AS lines_price,
    total_weight_kg, sum({_QUANTITY} * unit_weight_kg) AS lines_weight_kg
FROM purchases JOIN purchase_lines USING (transaction_id)
GROUP BY transaction_id, total_price, total_weight_kg
HAVING total_price <> lines_price OR total_weight_kg <> lines_weight_kg
"""

REJECTED_BASKET_LINES = f"""
SELECT l.*,
    if(item_name IN (SELECT item_name FROM catalog_items), refusal, 'unknown_item') AS reason
FROM basket_lines l LEFT JOIN ({BUILD_TRANSACTIONS}) b
    ON b.membership_id IS NOT DISTINCT FROM l.membership_id
    AND b.basket_ts IS NOT DISTINCT FROM l.basket_ts
WHERE reason IS NOT NULL
"""

APPEND_CHECKED_PURCHASES = """
WITH p AS (
    SELECT *,
        total_price >= 0 AND total_weight_kg >= 0 AND status IN ('pending', 'completed') AS ok,
        coalesce(regexp_full_match(mobile_no, '[0-9]{8}'), false) AS has_member,
        ok AND has_member AND transaction_ts < '2026-01-01 00:00:00+00' AS stored,
        transaction_ts >= '2025-12-01 00:00:00+00' AS offered
    FROM purchases LEFT JOIN members USING (member_id)
), l AS (
    SELECT *, quantity > 0 AND unit_price >= 0 AND unit_weight_kg > 0 AS ok,
        item_id IN (SELECT item_id FROM catalog_items WHERE cost >= 0 AND weight_kg > 0) AS has_item
    FROM purchase_lines
)
SELECT 'purchases' AS table_name, transaction_id, NULL::bigint AS item_id,
    CASE WHEN NOT ok THEN 'bad_value' WHEN stored THEN 'repeated_key'
         WHEN NOT has_member THEN 'unknown_member' ELSE 'appended' END AS verdict
FROM p WHERE offered
UNION ALL
SELECT 'purchase_lines', transaction_id, item_id,
    CASE WHEN NOT l.ok THEN 'bad_value' WHEN stored AND has_item THEN 'repeated_key'
         WHEN (p.ok AND has_member) IS NOT TRUE THEN 'unknown_purchase'
         WHEN NOT has_item THEN 'unknown_item' ELSE 'appended' END
FROM l LEFT JOIN p USING (transaction_id) WHERE offered IS NOT FALSE
"""
