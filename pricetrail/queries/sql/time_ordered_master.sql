-- Each line's place by time of sale and by arrival.
SELECT line_id,
       sold_at,
       item,
       row_number() OVER (ORDER BY sold_at NULLS LAST, line_id) AS time_no,
       row_number() OVER (ORDER BY line_id) AS file_no
FROM till_lines
