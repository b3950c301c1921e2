-- Per category, the views, those with a cart after them, and those with a purchase after that cart.
SELECT
    v.category_id,
    count(DISTINCT v.seq) AS views,
    count(DISTINCT v.seq) FILTER (c.seq IS NOT NULL) AS carted,
    count(DISTINCT v.seq) FILTER (b.seq IS NOT NULL) AS bought
FROM user_behavior v
LEFT JOIN (SELECT * FROM user_behavior WHERE behavior = 'cart') c
    ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.ts_s >= v.ts_s AND c.ts_s < v.ts_s + 900
LEFT JOIN (SELECT * FROM user_behavior WHERE behavior = 'buy') b
    ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.ts_s >= c.ts_s AND b.ts_s < v.ts_s + 900
WHERE v.behavior = 'pv'
    AND v.user_id IS NOT NULL AND v.item_id IS NOT NULL AND v.category_id IS NOT NULL AND v.ts_s IS NOT NULL
GROUP BY ALL
