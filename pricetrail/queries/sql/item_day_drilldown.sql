-- The listed items' lines of the checked trading day.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price)
FROM till_lines
WHERE day_date = DATE '2025-05-08' AND item IN (SELECT item FROM item_watchlist)
