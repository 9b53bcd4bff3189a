-- Brier score of logged raw and calibrated probabilities.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID)
SELECT count(*) AS rows, avg(pow(fraud_probability - y, 2)) AS brier_raw,
       avg(pow(calibrated_probability - y, 2)) AS brier_calibrated FROM s
