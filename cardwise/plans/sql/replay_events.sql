-- Replay-split transactions in time order with planned event and label send offsets.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2),
     r AS (SELECT j.* FROM j JOIN c3 USING (TransactionID) WHERE c3.i >= c3.c),
     q AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS seq,
                  lag(TransactionDT) OVER (ORDER BY TransactionDT, TransactionID) AS prev FROM r),
     st AS (SELECT *, CASE WHEN prev IS NULL THEN 0.0::DOUBLE
                           ELSE least(greatest(0.0::DOUBLE, (TransactionDT - prev)::DOUBLE / 60.0::DOUBLE), 1.0::DOUBLE) + 0.5::DOUBLE END AS step
            FROM q)
SELECT seq, TransactionID AS transaction_id, NULL::VARCHAR AS event_id,
       make_timestamp(epoch_us(TIMESTAMP '2026-06-10 12:00:00') + floor(TransactionDT)::BIGINT * 1000000) AS event_time,
       TransactionAmt AS amount, ProductCD AS product_cd, card1, CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS addr1,
       P_emaildomain, DeviceType, id_31, 'label-' || TransactionID AS label_event_id, isFraud = 1 AS label_is_fraud,
       sum(step) OVER (ORDER BY seq) AS send_offset_s, sum(step) OVER (ORDER BY seq) + 0.5::DOUBLE AS label_offset_s
FROM st
