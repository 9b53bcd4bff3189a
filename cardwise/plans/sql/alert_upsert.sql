-- The alert store: per alert_id the log row with the latest created_at.
WITH astore AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY created_at DESC) AS rn FROM alert_log) WHERE rn = 1)
SELECT alert_id, created_at, severity, alert_type, message, metadata FROM astore
