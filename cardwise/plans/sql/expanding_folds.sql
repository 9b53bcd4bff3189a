-- Three expanding time-ordered folds over the train split.
WITH j AS (SELECT t.TransactionID, t.TransactionDT FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     tr AS (SELECT TransactionID, i, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS nt FROM o),
     t AS (SELECT * FROM tr WHERE i < nt),
     f AS (SELECT * FROM (VALUES (0), (1), (2)) v(fold)),
     g AS (SELECT t.TransactionID, f.fold, t.i, t.nt - (3 - f.fold) * (t.nt // 4) AS start, t.nt // 4 AS size FROM t, f)
SELECT fold::INTEGER AS fold, TransactionID, CASE WHEN i < start THEN 'train' ELSE 'test' END AS role
FROM g WHERE i < start + size
