-- The regression of log monthly lines on log monthly price, per item.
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
), months AS (
    SELECT item, month_start, usual_price, count(*) AS lines
    FROM sales JOIN usual USING (item, month_start)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT item,
       count(*) AS month_count,
       regr_slope(ln(lines), ln(usual_price)) AS elasticity,
       regr_intercept(ln(lines), ln(usual_price)) AS intercept
FROM months
GROUP BY item
HAVING count(*) >= 8 AND max(usual_price) > 1.01 * min(usual_price)
