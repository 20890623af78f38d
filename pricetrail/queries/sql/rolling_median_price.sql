-- The lower median of each item's prices over the 28 days ending with each selling date.
WITH sales AS (
    SELECT item, sold_at::DATE AS sale_date, price
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
), measured AS (
    SELECT *, count(*) OVER weeks AS window_lines, quantile_disc(price, 0.5) OVER weeks AS median_price
    FROM sales
    WINDOW weeks AS (PARTITION BY item ORDER BY sale_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
)
SELECT item, sale_date, window_lines, median_price,
       count(*) FILTER (price < median_price / 2) AS low_lines,
       count(*) FILTER (price > median_price * 2) AS high_lines
FROM measured
GROUP BY ALL
