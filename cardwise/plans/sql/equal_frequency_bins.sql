-- Time-ordered position and 10-quantile bin of positions per transaction.
WITH o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS position,
                  count(*) OVER () AS n FROM card_txn),
     q AS (SELECT *, least(10, n)::DOUBLE AS qp, (n - 1)::DOUBLE AS span FROM o),
     k AS (SELECT * FROM range(1, 10) r(k))
SELECT q.TransactionID, q.position,
       sum(CASE WHEN k.k <= q.qp - 1 AND q.position > q.span * (((k.k::DOUBLE * (1.0::DOUBLE / q.qp)) * 100.0::DOUBLE) / 100.0::DOUBLE)
                THEN 1 ELSE 0 END)::INTEGER AS bin
FROM q, k
GROUP BY q.TransactionID, q.position
