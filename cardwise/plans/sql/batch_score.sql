-- Fraud probability of every joined transaction under model risk-lr-2026.06.1.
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
           FROM r),
     terms AS (SELECT DISTINCT model_version, feature, level, impute_value, center, spread, weight
               FROM model_terms WHERE model_version = 'risk-lr-2026.06.1'),
     nl AS (SELECT * FROM (SELECT TransactionID, TransactionAmt::DOUBLE AS TransactionAmt, TransactionDT::DOUBLE AS TransactionDT, card1::DOUBLE AS card1, addr1::DOUBLE AS addr1, TransactionAmt_log1p::DOUBLE AS TransactionAmt_log1p, TransactionAmt_cents::DOUBLE AS TransactionAmt_cents, has_identity::DOUBLE AS has_identity, missing_addr1::DOUBLE AS missing_addr1, missing_P_emaildomain::DOUBLE AS missing_P_emaildomain, missing_DeviceType::DOUBLE AS missing_DeviceType, transaction_day::DOUBLE AS transaction_day, transaction_hour::DOUBLE AS transaction_hour FROM f) UNPIVOT INCLUDE NULLS (x FOR feature IN (TransactionAmt, TransactionDT, card1, addr1, TransactionAmt_log1p, TransactionAmt_cents, has_identity, missing_addr1, missing_P_emaildomain, missing_DeviceType, transaction_day, transaction_hour))),
     ns AS (SELECT nl.TransactionID, sum(tm.weight * ((CASE WHEN nl.x IS NULL OR isnan(nl.x) THEN tm.impute_value ELSE nl.x END) - tm.center) / tm.spread) AS v
            FROM nl JOIN terms tm ON tm.feature = nl.feature AND tm.level IS NULL GROUP BY nl.TransactionID),
     cl AS (SELECT * FROM (SELECT TransactionID, ProductCD, P_emaildomain, DeviceType, id_31 FROM f) UNPIVOT INCLUDE NULLS (lv FOR feature IN (ProductCD, P_emaildomain, DeviceType, id_31))),
     cs AS (SELECT cl.TransactionID, sum(coalesce(tm.weight, 0.0)) AS v
            FROM cl LEFT JOIN terms tm ON tm.feature = cl.feature AND tm.level = cl.lv GROUP BY cl.TransactionID),
     sc AS (SELECT f.TransactionID,
                   1.0::DOUBLE / (1.0::DOUBLE + exp(-((SELECT sum(weight) FROM terms WHERE feature = 'intercept') + coalesce(ns.v, 0.0) + coalesce(cs.v, 0.0)))) AS p
            FROM f LEFT JOIN ns USING (TransactionID) LEFT JOIN cs USING (TransactionID))
SELECT TransactionID, p AS fraud_probability FROM sc
