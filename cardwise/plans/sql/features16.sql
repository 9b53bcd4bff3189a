-- The sixteen model features of every joined transaction.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     r AS (SELECT TransactionID, CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS amt,
                  CASE WHEN isnan(TransactionDT::DOUBLE) THEN NULL ELSE TransactionDT::DOUBLE END AS dt,
                  CASE WHEN isnan(addr1) THEN NULL ELSE addr1 END AS a1, card1, ProductCD, P_emaildomain, DeviceType, id_31 FROM j),
     f AS (SELECT TransactionID, amt AS TransactionAmt, dt AS TransactionDT, coalesce(ProductCD, 'missing') AS ProductCD,
                  card1, a1 AS addr1, coalesce(P_emaildomain, 'missing') AS P_emaildomain,
                  coalesce(DeviceType, 'missing') AS DeviceType, coalesce(id_31, 'missing') AS id_31,
                  CASE WHEN amt IS NULL THEN NULL WHEN amt < 0 THEN ln(1.0::DOUBLE) ELSE ln(1.0::DOUBLE + amt) END AS TransactionAmt_log1p,
                  ((round_even(coalesce(amt, 0.0::DOUBLE) * 100.0::DOUBLE, 0)::BIGINT % 100 + 100) % 100)::INTEGER AS TransactionAmt_cents,
                  (DeviceType IS NOT NULL OR id_31 IS NOT NULL)::INTEGER AS has_identity,
                  (a1 IS NULL)::INTEGER AS missing_addr1, (P_emaildomain IS NULL)::INTEGER AS missing_P_emaildomain,
                  (DeviceType IS NULL)::INTEGER AS missing_DeviceType,
                  floor(coalesce(dt, 0.0::DOUBLE) / 86400.0::DOUBLE)::INTEGER AS transaction_day,
                  ((floor(coalesce(dt, 0.0::DOUBLE) / 3600.0::DOUBLE)::BIGINT % 24 + 24) % 24)::INTEGER AS transaction_hour
           FROM r)
SELECT TransactionID, TransactionAmt, TransactionDT, ProductCD, card1, addr1, P_emaildomain, DeviceType, id_31, TransactionAmt_log1p, TransactionAmt_cents, has_identity, missing_addr1, missing_P_emaildomain, missing_DeviceType, transaction_day, transaction_hour FROM f
