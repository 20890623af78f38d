-- Each problem of each stored report row.
WITH reported AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM past_reports
), checked AS (
    SELECT row_id,
           [
               if(valid_to < valid_from, 'inverted', NULL),
               if(valid_from > lag(valid_to) OVER report + 1, 'gap', NULL),
               if(valid_from < lag(valid_to) OVER report + 1, 'overlap', NULL),
               if(price = lag(price) OVER report, 'same_price', NULL),
               if(row_number() OVER report = 1 AND valid_from > (SELECT min(valid_from) FROM reported),
                  'late_start', NULL),
               if(lead(row_id) OVER report IS NOT NULL AND valid_to = DATE '2099-12-31', 'early_open', NULL),
               if(lead(row_id) OVER report IS NULL AND valid_to <> DATE '2099-12-31', 'not_open', NULL)
           ] AS problems
    FROM reported
    WHERE item IS NOT NULL AND item_type IS NOT NULL
    WINDOW report AS (PARTITION BY item, item_type ORDER BY row_id)
)
SELECT * FROM (SELECT row_id, unnest(problems) AS problem FROM checked) WHERE problem IS NOT NULL
UNION ALL
SELECT row_id, 'missing_value'
FROM reported
WHERE item IS NULL OR item_type IS NULL OR price IS NULL OR valid_from IS NULL OR valid_to IS NULL
