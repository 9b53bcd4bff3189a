-- The prediction store: per event_id the log row with the greatest (batch_id, scored_at).
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1)
SELECT event_id, transaction_id, scored_at, model_version, fraud_probability, calibrated_probability,
       conformal_prediction_set, uncertainty, decision, latency_ms, batch_id FROM store
