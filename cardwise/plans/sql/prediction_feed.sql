-- The 100 newest stored predictions.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY scored_at DESC, event_id DESC)::INTEGER AS position, event_id, transaction_id, scored_at,
       decision, calibrated_probability, latency_ms
FROM store ORDER BY scored_at DESC, event_id DESC LIMIT 100
