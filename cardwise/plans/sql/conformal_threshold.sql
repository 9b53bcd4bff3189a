-- Split-conformal threshold at alpha 0.1 from logged raw scores and true labels.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.fraud_probability AS p, t.isFraud AS y FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     nc AS (SELECT 1.0::DOUBLE - CASE WHEN y = 1 THEN p ELSE 1.0::DOUBLE - p END AS s FROM s),
     r AS (SELECT s, row_number() OVER (ORDER BY s) AS rn FROM nc),
     c AS (SELECT count(*) AS n, ceil((count(*) + 1)::DOUBLE * (1.0::DOUBLE - 0.1::DOUBLE))::BIGINT AS k FROM nc)
SELECT n, k, CASE WHEN k > n THEN 1.0::DOUBLE ELSE (SELECT r.s FROM r WHERE r.rn = c.k) END AS threshold FROM c
