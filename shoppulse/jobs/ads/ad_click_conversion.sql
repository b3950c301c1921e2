-- Per ad, its clicks and the purchases whose last click of the preceding 15 minutes it had.
WITH clicks AS (
    SELECT * FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts_s IS NOT NULL
), credited AS (
    SELECT c.ad_id, p.user_id
    FROM user_behavior p
    JOIN clicks c ON c.user_id = p.user_id AND c.ts_s > p.ts_s - 900 AND c.ts_s <= p.ts_s
    WHERE p.behavior = 'buy'
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.ts_s DESC, c.seq DESC) = 1
), earned AS (
    SELECT ad_id, count(*) AS purchase_cnt, count(DISTINCT user_id) AS buyer_cnt FROM credited GROUP BY ad_id
)
SELECT ad_id, click_cnt, coalesce(purchase_cnt, 0) AS purchase_cnt, coalesce(buyer_cnt, 0) AS buyer_cnt
FROM (SELECT ad_id, count(*) AS click_cnt FROM clicks GROUP BY ad_id) LEFT JOIN earned USING (ad_id)
