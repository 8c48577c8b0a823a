"""DuckDB reference SQL used to verify the fulfilment queries in tests."""

LATEST_FULFILMENT_STATUS = """
SELECT transaction_id, new_status AS status,
    CASE WHEN new_status = 'completed' THEN updated_at END AS completed_at,
    update_id AS last_update_id, count(*) OVER (PARTITION BY transaction_id) AS accepted_updates
FROM (SELECT DISTINCT * FROM purchase_updates) SEMI JOIN purchases USING (transaction_id)
WHERE new_status IN ('pending', 'completed')
    AND new_member_id IS NULL AND new_total_price IS NULL AND new_total_weight_kg IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

COMPLETE_PURCHASES = f"""
SELECT transaction_id, member_id, transaction_ts, total_price, total_weight_kg,
    coalesce(u.status, p.status) AS status,
    CASE WHEN u.status IS NULL THEN p.completed_at ELSE u.completed_at END AS completed_at
FROM purchases p LEFT JOIN ({LATEST_FULFILMENT_STATUS}) u USING (transaction_id)
"""

SHIPMENT_WEIGHT_LOOKUP = """
SELECT transaction_id, total_weight_kg
FROM purchases SEMI JOIN purchase_updates USING (transaction_id)
"""

PENDING_SHIPMENT_MANIFEST = """
WITH manifest AS (
    SELECT transaction_id, transaction_ts, total_weight_kg, count(item_id) AS line_count,
        coalesce(sum(quantity), 0)::bigint AS units,
        first(item_id ORDER BY quantity::decimal(20, 0) * unit_weight_kg DESC, item_id)
            AS heaviest_item_id
    FROM purchases LEFT JOIN purchase_lines USING (transaction_id)
    WHERE status = 'pending' GROUP BY ALL
)
SELECT manifest.*, item_name AS heaviest_item_name
FROM manifest LEFT JOIN catalog_items ON item_id = heaviest_item_id
"""

FULFILMENT_BACKLOG_DAILY = """
WITH spans AS (
    SELECT total_weight_kg, timezone('UTC', transaction_ts)::date AS opens,
        CASE WHEN status <> 'completed' THEN NULL
             WHEN completed_at >= transaction_ts THEN timezone('UTC', completed_at)::date
             ELSE opens END AS closes
    FROM purchases
), days AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::date
        AS backlog_date
    FROM spans
)
SELECT backlog_date,
    count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > backlog_date) AS waiting,
    coalesce(sum(total_weight_kg) FILTER (closes IS NULL OR closes > backlog_date), 0)
        AS waiting_weight_kg
FROM days JOIN spans ON opens <= backlog_date GROUP BY backlog_date
"""

REFUSED_PURCHASE_UPDATES = """
SELECT DISTINCT u.*,
    CASE WHEN new_member_id IS NOT NULL OR new_total_price IS NOT NULL
             OR new_total_weight_kg IS NOT NULL THEN 'protected_column'
         WHEN coalesce(new_status, '') NOT IN ('pending', 'completed') THEN 'bad_status'
         WHEN p.transaction_id IS NULL THEN 'unknown_purchase' END AS reason
FROM purchase_updates u LEFT JOIN purchases p ON p.transaction_id = u.transaction_id
WHERE reason IS NOT NULL
"""
