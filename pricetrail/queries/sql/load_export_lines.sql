-- The raw export as typed lines, each with the names of its unreadable fields.
WITH typed AS (
    SELECT line_no,
           if(length(sold_at) = 19 AND try(sold_at::TIMESTAMP)::TEXT = sold_at, sold_at::TIMESTAMP, NULL) AS sold_at,
           if(length(day_date) = 10 AND try(day_date::DATE)::TEXT = day_date, day_date::DATE, NULL) AS day_date,
           if(item IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, item) AS item,
           if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), price::DOUBLE, NULL) AS price,
           if(regexp_full_match(table_no, '[0-9]{1,9}(\.0)?'), table_no::INT, NULL) AS table_no,
           if(payment IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, payment) AS payment
    FROM till_export
)
SELECT typed.*,
       concat_ws(
           ',',
           if(typed.sold_at IS NULL AND raw.sold_at NOT IN ('', 'NA', 'N/A', 'NaN', 'null'), 'sold_at', NULL),
           if(typed.day_date IS NULL AND raw.day_date NOT IN ('', 'NA', 'N/A', 'NaN', 'null'), 'day_date', NULL),
           if(typed.price IS NULL AND raw.price NOT IN ('', 'NA', 'N/A', 'NaN', 'null'), 'price', NULL),
           if(typed.table_no IS NULL AND raw.table_no NOT IN ('', 'NA', 'N/A', 'NaN', 'null'), 'table_no', NULL)
       ) AS bad_fields
FROM typed JOIN till_export AS raw USING (line_no)
