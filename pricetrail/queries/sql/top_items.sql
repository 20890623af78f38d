-- The 20 items with most lines.
SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INT AS rank_no, item, count(*) AS line_count
FROM till_lines
WHERE item IS NOT NULL
GROUP BY item
QUALIFY rank_no <= 20
