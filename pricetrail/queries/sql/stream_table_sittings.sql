-- Each table's lines, grouped wherever no pause exceeds 60 minutes.
WITH marked AS (
    SELECT *,
           sold_at > lag(sold_at) OVER (PARTITION BY table_no ORDER BY sold_at, line_id) + INTERVAL 60 MINUTES AS opens
    FROM till_lines
    WHERE table_no IS NOT NULL AND sold_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_no ORDER BY sold_at, line_id) AS sitting FROM marked
)
SELECT table_no,
       min(sold_at) AS started_at,
       max(sold_at) AS ended_at,
       count(*) AS line_count,
       count(*) FILTER (payment = 'Credit') AS credit_lines,
       max(price) FILTER (isfinite(price)) AS top_price
FROM numbered
GROUP BY table_no, sitting
