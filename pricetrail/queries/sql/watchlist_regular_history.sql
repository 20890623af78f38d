-- The price history of the listed items' regular sales.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price
    FROM till_lines
    WHERE item IN (SELECT item FROM item_watchlist) AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       if(version_no = 1, (SELECT min(sold_at) FROM till_lines), sold_at)::DATE AS valid_from,
       coalesce((lead(sold_at) OVER versions)::DATE - 1, DATE '2099-12-31') AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
