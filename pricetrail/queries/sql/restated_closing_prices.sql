-- Closing prices that differ before and after the updates.
WITH deciding AS (
    SELECT * FROM till_updates QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM till_lines ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT line_id, sold_at, day_date, item, price, table_no, payment FROM deciding WHERE change_kind <> 'void'
), sides AS (
    SELECT 'old' AS side, * FROM till_lines UNION ALL SELECT 'new', * FROM merged
), closings AS (
    SELECT item,
           sold_at::DATE AS sale_date,
           last(price ORDER BY sold_at, line_id) FILTER (side = 'old') AS old_price,
           last(price ORDER BY sold_at, line_id) FILTER (side = 'new') AS new_price
    FROM sides
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT item,
       sale_date,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       old_price,
       new_price
FROM closings
WHERE old_price IS DISTINCT FROM new_price
