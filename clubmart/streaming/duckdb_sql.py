"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from clubmart.plans.access.duckdb_sql import AUDITED_REQUESTS
from clubmart.plans.fulfilment.duckdb_sql import LATEST_FULFILMENT_STATUS
from clubmart.plans.images.duckdb_sql import PROCESS_IMAGES, UPLOADS, VALIDATE_UPLOADS

MEMBER_SPEND_STREAM = """
WITH totals AS (
    SELECT date_trunc('month', timezone('UTC', transaction_ts))::date AS sales_month,
        member_id, membership_id, sum(total_price) AS total_spent
    FROM purchases JOIN members USING (member_id) GROUP BY ALL
)
SELECT sales_month,
    row_number() OVER (PARTITION BY sales_month ORDER BY total_spent DESC, member_id)::int
        AS spend_rank,
    member_id, membership_id, total_spent
FROM totals QUALIFY spend_rank <= 10
"""

TRENDING_ITEMS_STREAM = """
WITH windowed AS (
    SELECT date_trunc('hour', basket_ts) - to_hours(unnest(range(6))) AS window_start,
        item_name, quantity
    FROM basket_lines WHERE basket_ts IS NOT NULL AND item_name IS NOT NULL AND quantity > 0
), totals AS (
    SELECT window_start, item_name, sum(quantity)::bigint AS units FROM windowed GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY units DESC, item_name)::int AS item_rank,
    item_name, units
FROM totals QUALIFY item_rank <= 3
"""

BASKET_TOTALS_STREAM = """
SELECT membership_id, basket_ts, count(*) AS line_count, count(item_id) AS priced_lines,
    coalesce(sum(quantity::decimal(20, 0) * cost), 0) AS total_price,
    coalesce(sum(quantity::decimal(20, 0) * weight_kg), 0) AS total_weight_kg
FROM basket_lines b
LEFT JOIN (FROM catalog_items QUALIFY count(*) OVER (PARTITION BY item_name) = 1) i
    ON i.item_name = b.item_name AND quantity > 0
WHERE membership_id IS NOT NULL AND basket_ts IS NOT NULL GROUP BY ALL
"""

FULFILMENT_STATUS_STREAM = LATEST_FULFILMENT_STATUS

DENIED_ACCESS_BURSTS_STREAM = f"""
WITH paced AS (
    SELECT user_name, logged_at, log_id,
        logged_at > INTERVAL 10 MINUTES + lag(logged_at)
            OVER (PARTITION BY user_name ORDER BY logged_at, log_id) AS after_pause
    FROM ({AUDITED_REQUESTS}) WHERE NOT allowed
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY user_name ORDER BY logged_at, log_id) AS burst_no
    FROM paced
)
SELECT user_name, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS denied_requests
FROM numbered GROUP BY user_name, burst_no HAVING count(*) >= 5
"""

MERGE_UPLOAD_STREAMS = f"""
SELECT upload_id, object_key, channel, uploaded_at, broker.partition_no, broker.offset_no,
    sha256(content) AS sha256
FROM {UPLOADS}
"""

IMAGE_INGEST_STREAM = f"""
SELECT u.upload_id, channel, timezone('UTC', uploaded_at)::date AS upload_date,
    CASE WHEN verdict <> 'valid' THEN 'rejected'
         WHEN readable THEN 'processed' ELSE 'dead_letter' END AS outcome,
    v.size_bytes, image_format, width, height
FROM {UPLOADS} u JOIN ({VALIDATE_UPLOADS}) v USING (upload_id)
LEFT JOIN ({PROCESS_IMAGES}) p ON p.upload_id = u.upload_id AND readable AND verdict = 'valid'
"""

RETAINED_IMAGE_AGGREGATES = f"""
SELECT timezone('UTC', uploaded_at)::date AS upload_date, channel, count(*) AS uploads,
    count(*) FILTER (verdict = 'valid') AS valid_uploads, sum(size_bytes)::bigint AS total_bytes
FROM {UPLOADS} JOIN ({VALIDATE_UPLOADS}) USING (upload_id) GROUP BY ALL
"""

UPLOAD_LATENCY_STREAM = """
SELECT u.upload_id, count(attempt_id) > 0 AS on_time, min(finished_at) AS processed_at,
    min(epoch_us(finished_at) - epoch_us(received_at)) // 1000000 AS latency_seconds
FROM image_uploads u LEFT JOIN image_attempts a ON a.upload_id = u.upload_id AND outcome = 'ok'
    AND finished_at BETWEEN received_at AND received_at + INTERVAL 15 MINUTES
GROUP BY u.upload_id
"""

CATALOG_HISTORY_STREAM = """
WITH steps AS (
    SELECT item_id, NULL AS valid_from, NULL AS change_id, cost, weight_kg FROM catalog_items
    UNION
    SELECT item_id, changed_at, change_id, cost, weight_kg
    FROM item_changes SEMI JOIN catalog_items USING (item_id)
    WHERE op = 'update' AND coalesce(cost >= 0, true) AND coalesce(weight_kg > 0, true)
), states AS (
    SELECT item_id, valid_from, last_value(cost IGNORE NULLS) OVER so_far AS cost,
        last_value(weight_kg IGNORE NULLS) OVER so_far AS weight_kg
    FROM steps WINDOW so_far AS (PARTITION BY item_id ORDER BY valid_from NULLS FIRST, change_id)
    QUALIFY row_number() OVER (PARTITION BY item_id, valid_from ORDER BY change_id DESC) = 1
), starts AS (
    FROM states QUALIFY (cost, weight_kg) IS DISTINCT FROM
        lag((cost, weight_kg)) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
)
SELECT item_id, row_number() OVER in_turn AS version_no, cost, weight_kg, valid_from,
    lead(valid_from) OVER in_turn AS valid_to
FROM starts WINDOW in_turn AS (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
"""
