-- The report rows that cover each request, and the latest of them.
SELECT request_id,
       count(row_id) AS covering_rows,
       max(row_id) AS row_id,
       last(if(isnan(price), NULL, price) ORDER BY row_id) AS price
FROM price_requests AS asked
LEFT JOIN past_reports AS reported ON reported.item = asked.item AND on_day BETWEEN valid_from AND valid_to
GROUP BY request_id
