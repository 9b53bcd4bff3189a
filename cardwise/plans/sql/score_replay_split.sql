-- Replay-split decisions with model risk-lr-2026.06.1 and policy policy-v1.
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
            FROM f LEFT JOIN ns USING (TransactionID) LEFT JOIN cs USING (TransactionID)),
     kn AS (SELECT x, y, lead(x) OVER (ORDER BY x) AS x2, lead(y) OVER (ORDER BY x) AS y2
            FROM (SELECT DISTINCT raw_score AS x, calibrated_score AS y FROM calibration_knots WHERE model_version = 'risk-lr-2026.06.1')),
     ends AS (SELECT min(x) AS x1, arg_min(y, x) AS y1, max(x) AS xl, arg_max(y, x) AS yl FROM kn),
     cal AS (SELECT sc.TransactionID, sc.p,
                    CASE WHEN sc.p <= ends.x1 THEN ends.y1 WHEN sc.p >= ends.xl THEN ends.yl
                         ELSE kn.y + (sc.p - kn.x) * (kn.y2 - kn.y) / (kn.x2 - kn.x) END AS q
             FROM sc CROSS JOIN ends LEFT JOIN kn ON kn.x <= sc.p AND sc.p < kn.x2),
     pol AS (SELECT * FROM decision_policies WHERE version = 'policy-v1'),
     d AS (SELECT cal.TransactionID, cal.p, cal.q, pol.approve_threshold AS a, pol.block_threshold AS b,
                  CASE WHEN (1.0::DOUBLE - cal.p) >= (1.0::DOUBLE - pol.conformal_threshold) AND cal.p >= (1.0::DOUBLE - pol.conformal_threshold) THEN ['legit', 'fraud']
                 WHEN (1.0::DOUBLE - cal.p) >= (1.0::DOUBLE - pol.conformal_threshold) THEN ['legit']
                 WHEN cal.p >= (1.0::DOUBLE - pol.conformal_threshold) THEN ['fraud'] ELSE ['legit', 'fraud'] END AS s
           FROM cal CROSS JOIN pol JOIN sp ON sp.TransactionID = cal.TransactionID WHERE sp.split = 'replay')
SELECT d.TransactionID, d.p AS fraud_probability, d.q AS calibrated_probability, d.s AS prediction_set,
       CASE WHEN s = ['legit'] AND q <= a THEN 'low' WHEN s = ['fraud'] AND q >= b THEN 'low'
            WHEN len(s) <> 1 THEN 'high' ELSE 'medium' END AS uncertainty,
       CASE WHEN s = ['legit'] AND q <= a THEN 'approve' WHEN s = ['fraud'] AND q >= b THEN 'block' ELSE 'review' END AS decision,
       list_slice(list_filter([
           CASE WHEN r.amt IS NOT NULL AND r.amt > 100 THEN {'feature': 'TransactionAmt', 'direction': 'increases_risk', 'contribution': NULL::DOUBLE} END,
           CASE WHEN r.card1 IS NOT NULL THEN {'feature': 'card1', 'direction': 'increases_risk', 'contribution': NULL::DOUBLE} END,
           CASE WHEN r.ProductCD IS NOT NULL THEN {'feature': 'ProductCD', 'direction': 'increases_risk', 'contribution': NULL::DOUBLE} END,
           CASE WHEN r.P_emaildomain IS NOT NULL THEN {'feature': 'P_emaildomain', 'direction': 'increases_risk', 'contribution': NULL::DOUBLE} END,
           CASE WHEN r.DeviceType IS NOT NULL THEN {'feature': 'DeviceType', 'direction': 'increases_risk', 'contribution': NULL::DOUBLE} END
       ], lambda x: x IS NOT NULL), 1, 3) AS reason_codes
FROM d JOIN r ON r.TransactionID = d.TransactionID
