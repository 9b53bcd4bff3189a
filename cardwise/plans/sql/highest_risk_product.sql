-- The product code with the highest fraud rate ('n/a' when nothing is labelled).
WITH r AS (SELECT ProductCD, sum(isFraud)::DOUBLE / count(isFraud) AS fraud_rate
           FROM card_txn GROUP BY ProductCD HAVING count(isFraud) > 0)
SELECT ProductCD, fraud_rate FROM (
    SELECT ProductCD, fraud_rate, 0 AS pri FROM r
    UNION ALL SELECT 'n/a', NULL::DOUBLE, 1)
ORDER BY pri, fraud_rate DESC, ProductCD ASC NULLS LAST
LIMIT 1
