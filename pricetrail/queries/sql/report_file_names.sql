-- Each bottled item's report name, and who keeps a name that several share.
WITH items AS (
    SELECT item,
           regexp_replace(replace(item, ' ', '_'), '[^\p{L}\p{N}_.\-]', '', 'g') AS slug,
           min(line_id) AS first_line_id
    FROM till_lines
    WHERE contains(item, 'Btl')
    GROUP BY item
)
SELECT item,
       slug,
       slug || '.csv' AS file_name,
       count(*) OVER (PARTITION BY slug) AS sharing_items,
       first_line_id = max(first_line_id) OVER (PARTITION BY slug) AS owns_file
FROM items
