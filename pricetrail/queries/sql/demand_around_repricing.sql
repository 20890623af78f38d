-- Lasting price changes with the item's lines in the 28 days on either side.
WITH sales AS (
    SELECT item, sold_at::DATE AS sale_date, price
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), days AS (
    SELECT * FROM sales
    GROUP BY item, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY count(*) DESC, price) = 1
), repricings AS (
    SELECT item, sale_date AS change_date, lag(price) OVER dates AS old_price, price AS new_price
    FROM days
    WINDOW dates AS (PARTITION BY item ORDER BY sale_date)
    QUALIFY old_price <> price
        AND old_price = lag(price, 2) OVER dates AND old_price = lag(price, 3) OVER dates
        AND price = lead(price) OVER dates AND price = lead(price, 2) OVER dates
)
SELECT item,
       change_date,
       old_price,
       new_price,
       count(*) FILTER (sale_date < change_date) AS lines_before,
       count(*) FILTER (sale_date >= change_date) AS lines_after
FROM repricings JOIN sales USING (item)
WHERE sale_date BETWEEN change_date - 28 AND change_date + 27
GROUP BY ALL
