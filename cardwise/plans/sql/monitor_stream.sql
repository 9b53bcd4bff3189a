-- Stream monitor: warning alert when the review rate of the 500 newest predictions reaches 0.10 x 2.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     l AS (SELECT * FROM store ORDER BY scored_at DESC, event_id DESC LIMIT 500),
     a AS (SELECT count(*) AS n, count(*) FILTER (WHERE decision = 'review') AS r FROM l)
SELECT NULL::VARCHAR AS alert_id, NULL::TIMESTAMP AS created_at, 'warning' AS severity, 'decision_rate_shift' AS alert_type,
       printf('Review rate increased from %.3f to %.3f', 0.10::DOUBLE, r::DOUBLE / n) AS message,
       0.10::DOUBLE AS reference_review_rate, r::DOUBLE / n AS current_review_rate
FROM a WHERE n > 0 AND r::DOUBLE / n >= 0.10::DOUBLE * 2.0::DOUBLE
