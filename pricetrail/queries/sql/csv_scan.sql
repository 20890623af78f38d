-- The raw export as typed lines, numbered in file order.
SELECT row_number() OVER (ORDER BY line_no) AS line_id,
       if(length(sold_at) = 19 AND try(sold_at::TIMESTAMP)::TEXT = sold_at, sold_at::TIMESTAMP, NULL) AS sold_at,
       if(length(day_date) = 10 AND try(day_date::DATE)::TEXT = day_date, day_date::DATE, NULL) AS day_date,
       if(item IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, item) AS item,
       if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), price::DOUBLE, NULL) AS price,
       if(regexp_full_match(table_no, '[0-9]{1,9}(\.0)?'), table_no::INT, NULL) AS table_no,
       if(payment IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, payment) AS payment
FROM till_export
