-- Rows, fraud count, fraud rate and identity coverage of the raw data.
WITH t AS (SELECT count(*) AS row_count, coalesce(sum(isFraud), 0)::BIGINT AS fraud_count FROM card_txn),
     m AS (SELECT count(*) AS matched FROM card_txn
           WHERE TransactionID IN (SELECT TransactionID FROM card_identity WHERE TransactionID IS NOT NULL))
SELECT row_count, fraud_count,
       CASE WHEN row_count = 0 THEN 0.0 ELSE fraud_count::DOUBLE / row_count END AS fraud_rate,
       CASE WHEN row_count = 0 THEN 0.0 ELSE matched::DOUBLE / row_count END AS identity_coverage
FROM t, m
