-- The regular bottle sales that changed their item's price.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price
    FROM till_lines
    WHERE contains(item, 'Btl') AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT line_id, item, sold_at, price, sold_at::DATE AS sale_date, true AS change_in_price FROM changes
