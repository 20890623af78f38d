-- Lines below half of their item's most frequent price in the month.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), usual AS (
    SELECT item, month_start, price AS usual_price
    FROM sales
    GROUP BY item, month_start, price
    QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
)
SELECT line_id, item, sold_at, price, usual_price, (table_no IN (100, 200) OR payment = 'Credit') IS TRUE AS explained
FROM sales JOIN usual USING (item, month_start)
WHERE usual_price > 0 AND price < usual_price / 2
