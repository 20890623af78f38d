-- Runs of equal prices among complete sales.
WITH steps AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id) AS opens
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY item ORDER BY sold_at, line_id))::BIGINT AS run_no FROM steps
)
SELECT item,
       run_no,
       min(price) AS price,
       count(*) AS line_count,
       min(sold_at) AS first_sold_at,
       max(sold_at) AS last_sold_at,
       lead(min(sold_at)) OVER (PARTITION BY item ORDER BY run_no) AS replaced_at
FROM numbered
GROUP BY item, run_no
