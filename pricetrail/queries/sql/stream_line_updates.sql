-- The last update of each line in the feed.
SELECT line_id,
       update_id,
       count(*) OVER (PARTITION BY line_id) AS update_count,
       change_kind = 'void' AS voided,
       if(voided, NULL, sold_at) AS sold_at,
       if(voided, NULL, item) AS item,
       if(voided, NULL, if(isnan(price), NULL, price)) AS price
FROM (SELECT DISTINCT * FROM till_updates)
QUALIFY update_id = max(update_id) OVER (PARTITION BY line_id)
