"""DuckDB reference SQL used to verify the catalogue queries in tests."""

INSERT_ITEMS = """
WITH inserts AS (
    SELECT DISTINCT *,
        CASE WHEN item_name IS NULL OR manufacturer_name IS NULL OR cost IS NULL
                 OR weight_kg IS NULL THEN 'missing_value'
             WHEN cost < 0 OR weight_kg <= 0 THEN 'out_of_range' END AS fault
    FROM item_changes WHERE op = 'insert'
), judged AS (
    SELECT change_id, changed_at,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN listed.item_id IS NOT NULL OR row_number() OVER (
                 PARTITION BY item_name, manufacturer_name, fault ORDER BY changed_at, change_id
             ) > 1 THEN 'duplicate'
             ELSE 'inserted' END AS verdict
    FROM inserts LEFT JOIN catalog_items listed USING (item_name, manufacturer_name)
)
SELECT change_id, verdict,
    CASE WHEN verdict = 'inserted' THEN (SELECT coalesce(max(item_id), 0) FROM catalog_items)
        + row_number() OVER (PARTITION BY verdict ORDER BY changed_at, change_id) END AS item_id
FROM judged
"""

UPDATE_ITEMS = """
WITH corrections AS (
    SELECT DISTINCT * FROM item_changes
    WHERE op = 'update' AND coalesce(cost >= 0, true) AND coalesce(weight_kg > 0, true)
)
SELECT item_id, i.item_name, i.manufacturer_name,
    coalesce(any_value(c.cost ORDER BY changed_at DESC, change_id DESC), i.cost) AS cost,
    coalesce(any_value(c.weight_kg ORDER BY changed_at DESC, change_id DESC), i.weight_kg)
        AS weight_kg,
    count(change_id) AS corrections
FROM catalog_items i LEFT JOIN corrections c USING (item_id)
GROUP BY item_id, i.item_name, i.manufacturer_name, i.cost, i.weight_kg
"""

DELETE_ITEMS = """
SELECT statement_id, count(DISTINCT i.item_id) AS target_items,
    count(DISTINCT i.item_id) FILTER (i.item_id IN (SELECT item_id FROM purchase_lines))
        AS sold_items,
    CASE WHEN bool_or(i.item_id IN (SELECT item_id FROM purchase_lines))
         THEN 'blocked' ELSE 'applied' END AS verdict
FROM item_changes c LEFT JOIN catalog_items i ON i.item_id = c.item_id
WHERE op = 'delete' GROUP BY statement_id
"""

DELETE_BLOCKERS = """
SELECT DISTINCT statement_id, item_id
FROM item_changes SEMI JOIN catalog_items USING (item_id) SEMI JOIN purchase_lines USING (item_id)
WHERE op = 'delete'
"""

DISCONTINUE_ITEMS = """
SELECT *, discontinued_at IS NULL AS is_active
FROM catalog_items LEFT JOIN (
    SELECT item_id, min(changed_at) AS discontinued_at
    FROM item_changes WHERE op = 'discontinue' GROUP BY item_id
) USING (item_id)
"""

MAINTAIN_CATALOG = f"""
SELECT corrected.* EXCLUDE (corrections), marked.discontinued_at
FROM ({UPDATE_ITEMS}) corrected JOIN ({DISCONTINUE_ITEMS}) marked USING (item_id)
ANTI JOIN (
    FROM item_changes JOIN ({DELETE_ITEMS}) USING (statement_id)
    WHERE op = 'delete' AND verdict = 'applied'
) USING (item_id)
UNION ALL
SELECT DISTINCT added.item_id, item_name, manufacturer_name, cost, weight_kg, NULL::timestamptz
FROM ({INSERT_ITEMS}) added JOIN item_changes USING (change_id) WHERE verdict = 'inserted'
"""

REFUSED_CATALOG_CHANGES = f"""
SELECT DISTINCT c.*,
    CASE WHEN op NOT IN ('insert', 'update', 'delete', 'discontinue') THEN 'unknown_op'
         WHEN op = 'insert' THEN nullif(added.verdict, 'inserted')
         WHEN listed.item_id IS NULL THEN if(op = 'update', 'unknown_item', NULL)
         WHEN op = 'update' AND (c.cost < 0 OR c.weight_kg <= 0) THEN 'out_of_range'
         WHEN op = 'delete' AND sold.item_id IS NOT NULL THEN 'sold_item'
         WHEN op = 'delete' AND removed.verdict = 'blocked' THEN 'blocked_statement' END AS reason
FROM item_changes c LEFT JOIN catalog_items listed ON listed.item_id = c.item_id
LEFT JOIN (SELECT DISTINCT item_id FROM purchase_lines) sold ON sold.item_id = c.item_id
LEFT JOIN ({INSERT_ITEMS}) added ON added.change_id = c.change_id
LEFT JOIN ({DELETE_ITEMS}) removed ON removed.statement_id = c.statement_id
WHERE reason IS NOT NULL
"""
