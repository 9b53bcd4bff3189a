-- The 100 newest stored alerts.
WITH astore AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY created_at DESC) AS rn FROM alert_log) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY created_at DESC, alert_id DESC)::INTEGER AS position, alert_id, created_at, severity, alert_type
FROM astore ORDER BY created_at DESC, alert_id DESC LIMIT 100
