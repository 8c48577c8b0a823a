-- An analyst's question over all four tables: what does each generation spend on each manufacturer?
SELECT
    i.manufacturer_name,
    CAST(floor(year(m.date_of_birth) / 10) * 10 AS INT) AS birth_decade,
    CAST(sum(l.quantity) AS BIGINT) AS units_sold,
    sum(CAST(l.quantity AS DECIMAL(20, 0)) * l.unit_price) AS revenue
FROM purchase_lines AS l
JOIN purchases AS p ON p.transaction_id = l.transaction_id
JOIN members AS m ON m.member_id = p.member_id
JOIN catalog_items AS i ON i.item_id = l.item_id
GROUP BY i.manufacturer_name, birth_decade
