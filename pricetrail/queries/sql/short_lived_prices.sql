-- Runs between two runs of one price that end within 24 hours of their start.
WITH steps AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id) AS opens
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY item ORDER BY sold_at, line_id))::BIGINT AS run_no FROM steps
), runs AS (
    SELECT first(line_id ORDER BY sold_at, line_id) AS first_line_id,
           item,
           run_no,
           min(sold_at) AS started_at,
           min(price) AS price,
           count(*) AS line_count,
           bool_and((table_no IN (100, 200) OR payment = 'Credit') IS TRUE) AS explained
    FROM numbered
    GROUP BY item, run_no
)
SELECT first_line_id, item, started_at, price, lag(price) OVER in_order AS surrounding_price, line_count, explained
FROM runs
WINDOW in_order AS (PARTITION BY item ORDER BY run_no)
QUALIFY surrounding_price = lead(price) OVER in_order
    AND lead(started_at) OVER in_order < started_at + INTERVAL 24 HOURS
