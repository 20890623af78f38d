-- Stored intervals of one price, joined where they overlap or touch.
WITH marked AS (
    SELECT *, coalesce(valid_from > max(valid_to) OVER earlier + 1, true) AS opens
    FROM past_reports
    WHERE item IS NOT NULL AND item_type IS NOT NULL AND isfinite(price) AND valid_from <= valid_to
    WINDOW earlier AS (
        PARTITION BY item, item_type, price ORDER BY valid_from, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), islands AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY item, item_type, price ORDER BY valid_from, row_id) AS island
    FROM marked
)
SELECT item, item_type, price, min(valid_from) AS valid_from, max(valid_to) AS valid_to, count(*) AS source_rows
FROM islands
GROUP BY item, item_type, price, island
