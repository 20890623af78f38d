-- Each excluded sale against the nearest earlier regular sale of its item.
WITH sales AS (
    SELECT *, (table_no IN (100, 200) OR payment = 'Credit') IS TRUE AS is_excluded
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
)
SELECT line_id,
       item,
       price,
       last_value(if(is_excluded, NULL, line_id) IGNORE NULLS) OVER in_order AS regular_line_id,
       last_value(if(is_excluded, NULL, price) IGNORE NULLS) OVER in_order AS regular_price,
       regular_price - price AS markdown
FROM sales
WINDOW in_order AS (PARTITION BY item ORDER BY sold_at, line_id)
QUALIFY is_excluded
