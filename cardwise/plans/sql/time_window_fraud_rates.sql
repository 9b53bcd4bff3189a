-- Six equal-frequency time windows: size, fraud count/rate and DT range.
WITH o AS (SELECT TransactionID, TransactionDT, isFraud,
                  row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS position, count(*) OVER () AS n
           FROM card_txn),
     q AS (SELECT *, least(6, n)::DOUBLE AS qp, (n - 1)::DOUBLE AS span FROM o),
     k AS (SELECT * FROM range(1, 6) r(k)),
     b AS (SELECT q.TransactionID, any_value(q.TransactionDT) AS TransactionDT, any_value(q.isFraud) AS isFraud,
                  sum(CASE WHEN k.k <= q.qp - 1 AND q.position > q.span * (((k.k::DOUBLE * (1.0::DOUBLE / q.qp)) * 100.0::DOUBLE) / 100.0::DOUBLE)
                           THEN 1 ELSE 0 END)::INTEGER AS time_window
           FROM q, k GROUP BY q.TransactionID)
SELECT time_window, count(*) AS row_count, coalesce(sum(isFraud), 0)::BIGINT AS fraud_count, avg(isFraud) AS fraud_rate,
       min(TransactionDT)::BIGINT AS dt_min, max(TransactionDT)::BIGINT AS dt_max
FROM b GROUP BY time_window
