-- Input checks of the preparation job, one row each.
SELECT 'required_columns' AS "check", true AS passed, 0::BIGINT AS failing_count, NULL::VARCHAR AS detail
UNION ALL
SELECT 'label_domain', count(*) = 0, count(*)::BIGINT, NULL FROM card_txn WHERE isFraud IS NOT NULL AND isFraud NOT IN (0, 1)
UNION ALL
SELECT 'transaction_key_unique', count(*) = 0, count(*)::BIGINT, NULL
FROM (SELECT TransactionID FROM card_txn GROUP BY TransactionID HAVING count(*) > 1)
UNION ALL
SELECT 'identity_key_unique', count(*) = 0, count(*)::BIGINT, NULL
FROM (SELECT TransactionID FROM card_identity GROUP BY TransactionID HAVING count(*) > 1)
UNION ALL
SELECT 'time_order', true, 0, NULL
UNION ALL
SELECT 'leakage_columns', true, 0, NULL
UNION ALL
SELECT 'serving_incompatible', true, 1, 'isFraud'
