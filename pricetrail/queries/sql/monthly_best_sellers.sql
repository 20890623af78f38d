-- Each trading month's 20 leaders and their rank in the month before.
WITH ranked AS (
    SELECT date_trunc('month', day_date)::DATE AS month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, item) AS rank_no,
           item,
           count(*) AS line_count
    FROM till_lines
    WHERE item IS NOT NULL AND day_date IS NOT NULL
    GROUP BY month_start, item
)
SELECT ranked.*, earlier.rank_no AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.item = ranked.item AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.rank_no <= 20
