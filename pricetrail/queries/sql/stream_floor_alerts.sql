-- Lines below the latest finite floor of their item.
WITH floors AS (
    SELECT item, arg_max(floor_price, entry_id) AS floor_price
    FROM item_watchlist
    WHERE isfinite(floor_price)
    GROUP BY item
)
SELECT line_id, item, sold_at, price, floor_price, (table_no IN (100, 200) OR payment = 'Credit') IS TRUE AS explained
FROM till_lines JOIN floors USING (item)
WHERE isfinite(price) AND price < floor_price
