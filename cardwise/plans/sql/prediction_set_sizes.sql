-- Prediction-set size distribution by model version and decision.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     g AS (SELECT model_version, decision, len(conformal_prediction_set)::INTEGER AS set_size, count(*) AS rows
           FROM store GROUP BY ALL)
SELECT model_version, decision, set_size, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY model_version) AS share FROM g
