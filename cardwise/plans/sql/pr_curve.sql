-- Precision and recall at every distinct logged raw score plus the closing point.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     h AS (SELECT fraud_probability AS p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY 1),
     c AS (SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp, sum(pos) OVER () AS total_pos FROM h)
SELECT p AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN total_pos = 0 THEN 1.0 ELSE tp::DOUBLE / total_pos END AS recall
FROM c
UNION ALL SELECT NULL::DOUBLE, 0, 0, 1.0, 0.0
