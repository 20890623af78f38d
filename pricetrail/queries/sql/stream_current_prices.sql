-- Each item's last regular sale.
SELECT item, line_id, sold_at, price, count(*) OVER (PARTITION BY item) AS line_count
FROM till_lines
WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
  AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY item ORDER BY sold_at DESC, line_id DESC) = 1
