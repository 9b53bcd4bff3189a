-- Share of transactions whose TransactionID has an identity record.
WITH t AS (SELECT count(*) AS transactions FROM card_txn),
     m AS (SELECT count(*) AS matched FROM card_txn
           WHERE TransactionID IN (SELECT TransactionID FROM card_identity WHERE TransactionID IS NOT NULL))
SELECT transactions, matched,
       CASE WHEN transactions = 0 THEN 0.0 ELSE matched::DOUBLE / transactions END AS coverage
FROM t, m
