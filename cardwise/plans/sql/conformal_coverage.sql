-- Per model version: share of stored predictions whose set contains the true label.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID)
SELECT model_version, count(*) AS rows,
       count(*) FILTER (WHERE list_contains(conformal_prediction_set, CASE WHEN y = 1 THEN 'fraud' ELSE 'legit' END)) AS covered,
       count(*) FILTER (WHERE list_contains(conformal_prediction_set, CASE WHEN y = 1 THEN 'fraud' ELSE 'legit' END))::DOUBLE / count(*) AS coverage,
       avg(len(conformal_prediction_set)) AS mean_set_size
FROM s GROUP BY model_version
