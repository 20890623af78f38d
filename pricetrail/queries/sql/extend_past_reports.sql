-- The old bottle reports followed by the new period's price changes.
WITH steps AS (
    SELECT item, false AS is_new, NULL::TIMESTAMP AS sold_at, row_id AS id, if(isnan(price), NULL, price) AS price,
           valid_from AS old_from, valid_to AS old_to
    FROM past_reports
    WHERE item_type = 'Btl' AND item IS NOT NULL
    UNION ALL
    SELECT item, true, sold_at, line_id, price, NULL, NULL
    FROM till_lines
    WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
), kept AS (
    SELECT * FROM steps
    QUALIFY NOT is_new OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY is_new, sold_at, id)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       CASE WHEN NOT is_new THEN old_from
            WHEN version_no = 1 THEN coalesce((SELECT min(valid_from) FROM past_reports), sold_at::DATE)
            ELSE sold_at::DATE END AS valid_from,
       CASE WHEN lead(is_new) OVER versions THEN (lead(sold_at) OVER versions)::DATE - 1
            WHEN is_new THEN DATE '2099-12-31'
            ELSE old_to END AS valid_to
FROM kept
WINDOW versions AS (PARTITION BY item ORDER BY is_new, sold_at, id)
