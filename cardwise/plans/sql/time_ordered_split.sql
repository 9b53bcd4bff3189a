-- Split of every joined transaction by its position in time order.
WITH j AS (SELECT t.TransactionID, t.TransactionDT FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT TransactionID, TransactionDT,
                  row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2)
SELECT TransactionID, TransactionDT,
       CASE WHEN i < a THEN 'train' WHEN i < b THEN 'calibration' WHEN i < c THEN 'validation' ELSE 'replay' END AS split
FROM c3
