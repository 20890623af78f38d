-- The master table once all updates are applied.
WITH deciding AS (
    SELECT * FROM till_updates QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM till_lines ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT line_id, sold_at, day_date, item, price, table_no, payment FROM deciding WHERE change_kind <> 'void'
)
SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM merged
