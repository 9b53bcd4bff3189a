-- Per transaction: what its card did earlier, and what the train split tells about its product, mail domain and amount.
WITH r AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM card_txn),
     t AS (SELECT *, pos < greatest(1, floor(n * 0.6)) AS train, coalesce(P_emaildomain, 'missing') AS domain FROM r),
     q AS (SELECT quantile_cont(TransactionAmt, [0.25, 0.5, 0.75, 0.95, 0.99]) AS edges, count(*) AS n_train FROM t WHERE train),
     d AS (SELECT domain, count(*) AS c FROM t WHERE train GROUP BY domain)
SELECT TransactionID,
       count(*) OVER earlier AS card_prior_count,
       count(*) OVER recent AS card_count_24h,
       coalesce(sum(TransactionAmt) OVER recent, 0.0) AS card_amount_24h,
       TransactionDT - max(TransactionDT) OVER earlier AS seconds_since_previous,
       avg(CASE WHEN train THEN isFraud END) OVER (PARTITION BY ProductCD ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS product_prior_fraud_rate,
       coalesce(d.c, 0) / (SELECT n_train FROM q) AS email_domain_share,
       len(list_filter((SELECT edges FROM q), lambda e: e < TransactionAmt))::INTEGER AS amount_bin
FROM t LEFT JOIN d USING (domain)
WINDOW earlier AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
