-- What becomes of each old or new bottle when new reports are published over old ones, one report per file name.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price FROM till_lines WHERE contains(item, 'Btl')
), flagged AS (
    SELECT *,
           coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true) AS changed
    FROM sales
), reports AS (
    SELECT item, true AS is_new, min(line_id) AS appears, count(*) FILTER (changed) AS size FROM flagged GROUP BY item
    UNION ALL
    SELECT item, false, min(row_id), count(*) FROM past_reports WHERE item_type = 'Btl' AND item NOTNULL GROUP BY item
), ranked AS (
    SELECT *,
           NOT is_new AND appears = max(appears) OVER (PARTITION BY file_name, is_new) AS owned,
           row_number() OVER (PARTITION BY file_name ORDER BY is_new DESC, appears DESC) = 1 AS owns,
           bool_or(NOT is_new) OVER (PARTITION BY file_name) AS existed
    FROM (
        SELECT *, regexp_replace(replace(item, ' ', '_'), '[^\p{L}\p{N}_.\-]', '', 'g') || '.csv' AS file_name
        FROM reports
    )
)
SELECT item,
       file_name,
       CASE WHEN NOT bool_or(owns) THEN 'overwritten'
            WHEN NOT bool_or(is_new) THEN 'kept'
            WHEN existed THEN 'replaced'
            ELSE 'added' END AS outcome,
       max(if(owned, size, 0)) AS old_rows,
       max(if(owns, size, 0)) AS report_rows
FROM ranked
GROUP BY item, file_name, existed
