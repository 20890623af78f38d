-- The 50 items with most lines on each trading day.
SELECT day_date,
       (row_number() OVER (PARTITION BY day_date ORDER BY count(*) DESC, item))::INT AS rank_no,
       item,
       count(*) AS line_count
FROM till_lines
WHERE item IS NOT NULL AND day_date IS NOT NULL
GROUP BY day_date, item
QUALIFY rank_no <= 50
