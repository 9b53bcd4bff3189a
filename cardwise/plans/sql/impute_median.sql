-- Median of each numeric model feature over the train split.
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
     o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2),
     sp AS (SELECT TransactionID, CASE WHEN i < a THEN 'train' WHEN i < b THEN 'calibration' WHEN i < c THEN 'validation' ELSE 'replay' END AS split FROM c3),
     tf AS (SELECT f.* FROM f JOIN sp USING (TransactionID) WHERE sp.split = 'train'),
     nl AS (SELECT * FROM (SELECT TransactionID, TransactionAmt::DOUBLE AS TransactionAmt, TransactionDT::DOUBLE AS TransactionDT, card1::DOUBLE AS card1, addr1::DOUBLE AS addr1, TransactionAmt_log1p::DOUBLE AS TransactionAmt_log1p, TransactionAmt_cents::DOUBLE AS TransactionAmt_cents, has_identity::DOUBLE AS has_identity, missing_addr1::DOUBLE AS missing_addr1, missing_P_emaildomain::DOUBLE AS missing_P_emaildomain, missing_DeviceType::DOUBLE AS missing_DeviceType, transaction_day::DOUBLE AS transaction_day, transaction_hour::DOUBLE AS transaction_hour FROM tf) UNPIVOT INCLUDE NULLS (x FOR feature IN (TransactionAmt, TransactionDT, card1, addr1, TransactionAmt_log1p, TransactionAmt_cents, has_identity, missing_addr1, missing_P_emaildomain, missing_DeviceType, transaction_day, transaction_hour))),
     names AS (SELECT * FROM (VALUES ('TransactionAmt'), ('TransactionDT'), ('card1'), ('addr1'), ('TransactionAmt_log1p'), ('TransactionAmt_cents'), ('has_identity'), ('missing_addr1'), ('missing_P_emaildomain'), ('missing_DeviceType'), ('transaction_day'), ('transaction_hour')) v(feature)),
     med AS (SELECT names.feature, quantile_cont(nl.x, 0.5) FILTER (WHERE nl.x IS NOT NULL AND NOT isnan(nl.x)) AS median,
                    count(nl.x) FILTER (WHERE nl.x IS NOT NULL AND NOT isnan(nl.x)) AS non_null
             FROM names LEFT JOIN nl ON nl.feature = names.feature GROUP BY names.feature)
SELECT feature, median, non_null::BIGINT AS non_null FROM med
