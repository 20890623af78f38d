-- Each item's prices, rises, cuts and days with several of them.
WITH steps AS (
    SELECT *, lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id) AS previous_price
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), counted AS (
    SELECT *, count(*) FILTER (price <> previous_price) OVER (PARTITION BY item, sold_at::DATE) AS day_moves FROM steps
)
SELECT item,
       count(*) AS line_count,
       count(DISTINCT price) AS price_count,
       count(*) FILTER (price > previous_price) AS rises,
       count(*) FILTER (price < previous_price) AS cuts,
       count(DISTINCT sold_at::DATE) FILTER (day_moves >= 2) AS flicker_days,
       first(price ORDER BY sold_at, line_id) AS first_price,
       last(price ORDER BY sold_at, line_id) AS last_price
FROM counted
GROUP BY item
