-- The 50 items with most lines on the checked trading day.
SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INT AS rank_no, item, count(*) AS line_count
FROM till_lines
WHERE item IS NOT NULL AND day_date = DATE '2025-05-08'
GROUP BY item
QUALIFY rank_no <= 50
