-- Hourly decision counts and review rate of the stored predictions.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1)
SELECT make_timestamp((epoch_us(scored_at) // 3600000000) * 3600000000) AS window_start,
       count(*) FILTER (WHERE decision = 'approve') AS approve, count(*) FILTER (WHERE decision = 'review') AS review,
       count(*) FILTER (WHERE decision = 'block') AS block, count(*) AS total,
       count(*) FILTER (WHERE decision = 'review')::DOUBLE / count(*) AS review_rate
FROM store GROUP BY 1
