-- Every distinct stored decision record checked against the decision event contract.
WITH d AS (SELECT DISTINCT * FROM decision_log),
     r AS (SELECT event_id, batch_id, list_sort(list_filter([
         CASE WHEN NOT coalesce(length(event_id) > 0, false) THEN 'event_id' END,
         CASE WHEN NOT coalesce(transaction_id > 0, false) THEN 'transaction_id' END,
         CASE WHEN scored_at IS NULL THEN 'scored_at' END,
         CASE WHEN NOT coalesce(length(model_version) > 0, false) THEN 'model_version' END,
         CASE WHEN NOT coalesce(length(feature_schema_version) > 0, false) THEN 'feature_schema_version' END,
         CASE WHEN NOT coalesce(length(decision_policy_version) > 0, false) THEN 'decision_policy_version' END,
         CASE WHEN NOT coalesce(isfinite(fraud_probability) AND fraud_probability BETWEEN 0 AND 1, false) THEN 'fraud_probability' END,
         CASE WHEN NOT coalesce(isfinite(calibrated_probability) AND calibrated_probability BETWEEN 0 AND 1, false) THEN 'calibrated_probability' END,
         CASE WHEN NOT coalesce(len(list_distinct(conformal_prediction_set)) = len(conformal_prediction_set)
                                AND len(list_filter(conformal_prediction_set, lambda x: x IS NULL OR x NOT IN ('legit', 'fraud'))) = 0, false)
              THEN 'conformal_prediction_set' END,
         CASE WHEN NOT coalesce(uncertainty IN ('low', 'medium', 'high'), false) THEN 'uncertainty' END,
         CASE WHEN NOT coalesce(decision IN ('approve', 'review', 'block'), false) THEN 'decision' END,
         CASE WHEN NOT coalesce(len(list_filter(reason_codes, lambda c: NOT (coalesce(length(c.feature) > 0, false)
                                    AND coalesce(c.direction IN ('increases_risk', 'decreases_risk'), false)
                                    AND (c.contribution IS NULL OR isfinite(c.contribution))))) = 0, false) THEN 'reason_codes' END,
         CASE WHEN NOT coalesce(isfinite(latency_ms) AND latency_ms >= 0, false) THEN 'latency_ms' END
     ], lambda x: x IS NOT NULL)) AS failed_rules FROM d)
SELECT event_id, batch_id, len(failed_rules) = 0 AS valid, failed_rules FROM r
