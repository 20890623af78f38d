-- The bottled items in order of first appearance.
SELECT item,
       row_number() OVER (ORDER BY min(line_id)) AS list_no,
       min(line_id) AS first_line_id,
       count(*) OVER () AS catalog_size
FROM till_lines
WHERE contains(item, 'Btl')
GROUP BY item
