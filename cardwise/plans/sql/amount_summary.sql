-- Mean, interpolated percentiles and maximum of transaction amounts.
SELECT avg(a) AS mean,
       quantile_cont(a, 0.25) AS p25, quantile_cont(a, 0.5) AS p50, quantile_cont(a, 0.75) AS p75,
       quantile_cont(a, 0.95) AS p95, quantile_cont(a, 0.99) AS p99, max(a) AS max
FROM (SELECT TransactionAmt AS a FROM card_txn WHERE TransactionAmt IS NOT NULL AND NOT isnan(TransactionAmt))
