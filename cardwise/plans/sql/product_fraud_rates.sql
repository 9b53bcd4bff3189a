-- Labelled rows, fraud count and fraud rate per product code.
SELECT ProductCD,
       count(isFraud) AS labelled,
       coalesce(sum(isFraud), 0)::BIGINT AS fraud_count,
       CASE WHEN count(isFraud) = 0 THEN NULL ELSE sum(isFraud)::DOUBLE / count(isFraud) END AS fraud_rate
FROM card_txn
GROUP BY ProductCD
