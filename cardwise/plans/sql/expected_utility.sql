-- Net value of logged decisions per model version.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID)
SELECT model_version, count(*) AS rows,
       sum(CASE WHEN decision = 'block' AND y = 1 THEN 100.0 WHEN decision = 'block' THEN -25.0
                WHEN decision = 'review' THEN -5.0 ELSE 0.0 END) AS utility
FROM s GROUP BY model_version
