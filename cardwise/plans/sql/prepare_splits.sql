-- Split summary of the preparation job: four time splits plus all rows with identity coverage.
WITH j AS (SELECT t.TransactionID, t.TransactionDT, t.isFraud FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2),
     s AS (SELECT *, CASE WHEN i < a THEN 'train' WHEN i < b THEN 'calibration' WHEN i < c THEN 'validation' ELSE 'replay' END AS split FROM c3),
     names AS (SELECT * FROM (VALUES ('train'), ('calibration'), ('validation'), ('replay')) v(split))
SELECT names.split,
       count(s.TransactionID) AS row_count,
       coalesce(sum(s.isFraud), 0)::BIGINT AS fraud_count,
       CASE WHEN count(s.TransactionID) = 0 THEN 0.0 ELSE coalesce(sum(s.isFraud), 0)::DOUBLE / count(s.TransactionID) END AS fraud_rate,
       min(s.TransactionDT)::BIGINT AS min_dt, max(s.TransactionDT)::BIGINT AS max_dt,
       NULL::DOUBLE AS identity_coverage
FROM names LEFT JOIN s ON names.split = s.split
GROUP BY names.split
UNION ALL
SELECT 'all', count(*), coalesce(sum(t.isFraud), 0)::BIGINT,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(t.isFraud), 0)::DOUBLE / count(*) END,
       min(t.TransactionDT)::BIGINT, max(t.TransactionDT)::BIGINT,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE t.TransactionID IN (SELECT TransactionID FROM card_identity))::DOUBLE / count(*) END
FROM card_txn t
