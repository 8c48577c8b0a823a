"""DuckDB SQL reference implementations of the sales queries, used to verify results in tests."""

_LINE_PRICE = "quantity::decimal(20, 0) * unit_price"
_SALES_DATE = "timezone('UTC', transaction_ts)::date"

MEMBER_SPEND = """
SELECT member_id, membership_id, first_name, last_name,
    count(*) AS purchase_count, sum(total_price) AS total_spent
FROM purchases JOIN members USING (member_id) GROUP BY ALL
"""

TOP_MEMBERS_BY_SPENDING = f"""
SELECT * EXCLUDE (purchase_count) FROM ({MEMBER_SPEND})
ORDER BY total_spent DESC, member_id LIMIT 10
"""

TOP_MEMBERS_WITH_TIES = f"""
SELECT * EXCLUDE (purchase_count), dense_rank() OVER (ORDER BY total_spent DESC)::int AS spend_rank
FROM ({MEMBER_SPEND}) QUALIFY spend_rank <= 10
"""

MEMBER_SALES = """
SELECT transaction_id, transaction_ts, member_id, membership_id, first_name, last_name,
    total_price, total_weight_kg
FROM purchases JOIN members USING (member_id)
"""

SALES_IN_PERIOD = (
    f"{MEMBER_SALES} WHERE {_SALES_DATE} BETWEEN '2026-03-01' AND '2026-05-31'"
)

PREVIEW_MEMBER_SALES = f"""
SELECT transaction_id, membership_id, total_price FROM ({MEMBER_SALES})
ORDER BY transaction_id DESC LIMIT 20
"""

MEMBERSHIP_STATUS = f"""
SELECT member_id, count(transaction_id) AS purchase_count,
    coalesce(sum(total_price), 0) AS total_spent, max(transaction_ts) AS last_purchase_at,
    (DATE '2026-07-01' - max({_SALES_DATE}))::int AS recency_days,
    CASE WHEN purchase_count = 0 THEN 'never_bought'
         WHEN recency_days <= 90 THEN 'active' ELSE 'lapsed' END AS member_status
FROM members LEFT JOIN (FROM purchases WHERE {_SALES_DATE} < '2026-07-01') USING (member_id)
GROUP BY member_id
"""

MEMBER_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT member_id, date_trunc('month', timezone('UTC', loaded_at))::date AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, {_SALES_DATE})::int AS months_since,
    cohort_size, count(DISTINCT member_id) AS buyers, buyers / cohort_size AS retention,
    sum(total_price) AS revenue
FROM purchases JOIN cohorts USING (member_id) WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
"""

DAILY_SALES_TREND = f"""
WITH days AS (
    SELECT unnest(generate_series(min({_SALES_DATE}), max({_SALES_DATE}), INTERVAL 1 DAY))::date
        AS sales_date
    FROM purchases
), daily AS (
    SELECT sales_date, count(transaction_id) AS purchase_count, count(DISTINCT member_id) AS buyers,
        coalesce(sum(total_price), 0) AS revenue, coalesce(sum(total_weight_kg), 0) AS weight_kg
    FROM days LEFT JOIN purchases ON {_SALES_DATE} = sales_date GROUP BY sales_date
)
SELECT *,
    sum(revenue) OVER (ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY sales_date) AS revenue_to_date
FROM daily
"""

LINE_ITEM_DETAILS = f"""
SELECT transaction_id, item_id, item_name, manufacturer_name, quantity, unit_price,
    cost AS current_cost, {_LINE_PRICE} AS line_price,
    quantity::decimal(20, 0) * unit_weight_kg AS line_weight_kg
FROM purchase_lines JOIN catalog_items USING (item_id)
"""

SOLD_ITEMS = (
    "SELECT * FROM catalog_items WHERE item_id IN (SELECT item_id FROM purchase_lines)"
)

ITEM_SALES_SUMMARY = f"""
SELECT item_id, item_name, manufacturer_name, count(transaction_id) > 0 AS ever_sold,
    coalesce(sum(quantity), 0)::bigint AS units_sold,
    count(DISTINCT transaction_id) AS transactions_containing_item,
    coalesce(sum({_LINE_PRICE}), 0) AS revenue
FROM catalog_items LEFT JOIN purchase_lines USING (item_id) GROUP BY ALL
"""

TOP_ITEMS_BY_UNITS = f"""
SELECT item_id, item_name, manufacturer_name, units_sold FROM ({ITEM_SALES_SUMMARY})
WHERE ever_sold ORDER BY units_sold DESC, item_id LIMIT 3
"""

TOP_ITEMS_BY_BASKETS = f"""
SELECT item_id, item_name, manufacturer_name, transactions_containing_item
FROM ({ITEM_SALES_SUMMARY})
WHERE ever_sold ORDER BY transactions_containing_item DESC, item_id LIMIT 3
"""

ITEM_REVENUE_CLASSES = f"""
WITH ranked AS (
    SELECT item_id, revenue, row_number() OVER by_revenue AS revenue_rank,
        sum(revenue) OVER by_revenue AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM ({ITEM_SALES_SUMMARY}) WINDOW by_revenue AS (ORDER BY revenue DESC, item_id)
)
SELECT * EXCLUDE (total),
    CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
         WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
         ELSE 'C' END AS revenue_class
FROM ranked
"""

TOP_ITEMS_BY_AGE_BAND = """
WITH sales AS (
    SELECT (floor((20260701 - strftime(date_of_birth, '%Y%m%d')::int) / 100000) * 10)::int
            AS age_band,
        item_id, item_name, sum(quantity)::bigint AS units_sold, count(DISTINCT member_id) AS buyers
    FROM purchase_lines JOIN purchases USING (transaction_id)
    JOIN members USING (member_id) JOIN catalog_items USING (item_id)
    GROUP BY ALL
)
SELECT age_band,
    row_number() OVER (PARTITION BY age_band ORDER BY units_sold DESC, item_id)::int AS item_rank,
    item_id, item_name, units_sold, buyers
FROM sales QUALIFY item_rank <= 3
"""

MANUFACTURER_SALES_ROLLUP = f"""
SELECT manufacturer_name, date_trunc('month', {_SALES_DATE})::date AS sales_month,
    sum(quantity)::bigint AS units_sold, count(DISTINCT transaction_id) AS purchase_count,
    sum({_LINE_PRICE}) AS revenue
FROM purchase_lines JOIN purchases USING (transaction_id) JOIN catalog_items USING (item_id)
GROUP BY ROLLUP (manufacturer_name, sales_month) HAVING count(*) > 0
"""

ITEM_PRICE_HISTORY = """
WITH changes AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER
        (PARTITION BY item_id ORDER BY transaction_ts, transaction_id) AS changed
    FROM purchase_lines JOIN purchases USING (transaction_id)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER
        (PARTITION BY item_id ORDER BY transaction_ts, transaction_id) AS period_no
    FROM changes
)
SELECT item_id, period_no, unit_price, min(transaction_ts) AS first_sold_at,
    max(transaction_ts) AS last_sold_at, sum(quantity)::bigint AS units_sold
FROM numbered GROUP BY ALL
"""

ITEMS_BOUGHT_TOGETHER = """
WITH counted AS (
    SELECT transaction_id, item_id, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM purchase_lines
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT transaction_id) FROM purchase_lines)
        / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets HAVING count(*) >= 3
"""

FREQUENT_ITEMSETS = """
WITH RECURSIVE needed AS (
    SELECT greatest(10, ceil(count(DISTINCT transaction_id) / 1000)) FROM purchase_lines
), holdings(transaction_id, items) AS (
    SELECT DISTINCT transaction_id, []::bigint[] FROM purchase_lines
    UNION ALL
    SELECT transaction_id, list_append(items, item_id)
    FROM holdings JOIN purchase_lines USING (transaction_id)
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= (FROM needed)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::int AS set_size, count(*) AS baskets
FROM holdings WHERE len(items) > 0 GROUP BY items
"""
