-- Paid regular sales against their month's usual price, per item and hour.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), usual AS (
    SELECT item, month_start, price AS usual_price
    FROM sales
    GROUP BY item, month_start, price
    QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
)
SELECT item,
       hour(sold_at)::INT AS sale_hour,
       count(*) AS line_count,
       count(*) FILTER (price < usual_price) AS lines_below,
       avg(price / usual_price) AS mean_ratio
FROM sales JOIN usual USING (item, month_start)
GROUP BY ALL
