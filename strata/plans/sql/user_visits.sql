WITH e AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM numbered GROUP BY user_id, visit
