-- Groups of lines that differ only in their id.
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, item, sold_at, count(*) AS copies
FROM till_lines
GROUP BY sold_at, day_date, item, if(isnan(price), NULL, price), table_no, payment
HAVING count(*) > 1
