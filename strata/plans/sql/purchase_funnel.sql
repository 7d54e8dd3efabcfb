WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, ts AS first, ts AS last FROM e WHERE event_type = 'signup'),
s2 AS (SELECT DISTINCT s.user_id, s.first, e.ts AS last FROM s1 s JOIN e ON e.user_id = s.user_id AND event_type = 'view' AND ts > last AND ts <= first + INTERVAL 24 HOUR),
s3 AS (SELECT DISTINCT s.user_id, s.first, e.ts AS last FROM s2 s JOIN e ON e.user_id = s.user_id AND event_type = 'click' AND ts > last AND ts <= first + INTERVAL 24 HOUR),
s4 AS (SELECT DISTINCT s.user_id, s.first, e.ts AS last FROM s3 s JOIN e ON e.user_id = s.user_id AND event_type = 'purchase' AND ts > last AND ts <= first + INTERVAL 24 HOUR)
SELECT 1 AS step, 'signup' AS event_type, (SELECT count(DISTINCT user_id) FROM s1) AS users
UNION ALL SELECT 2, 'view', (SELECT count(DISTINCT user_id) FROM s2)
UNION ALL SELECT 3, 'click', (SELECT count(DISTINCT user_id) FROM s3)
UNION ALL SELECT 4, 'purchase', (SELECT count(DISTINCT user_id) FROM s4)
