-- Raw vs calibrated logged probabilities: Brier score and expected calibration error.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     b AS (SELECT calibrated_probability AS q, fraud_probability AS p, y,
                  CASE WHEN q >= 0.9::DOUBLE AND q <= 1.0::DOUBLE THEN 9
                 WHEN q >= 0.8::DOUBLE AND q < 0.9::DOUBLE THEN 8
                 WHEN q >= 0.7000000000000001::DOUBLE AND q < 0.8::DOUBLE THEN 7
                 WHEN q >= 0.6000000000000001::DOUBLE AND q < 0.7000000000000001::DOUBLE THEN 6
                 WHEN q >= 0.5::DOUBLE AND q < 0.6000000000000001::DOUBLE THEN 5
                 WHEN q >= 0.4::DOUBLE AND q < 0.5::DOUBLE THEN 4
                 WHEN q >= 0.30000000000000004::DOUBLE AND q < 0.4::DOUBLE THEN 3
                 WHEN q >= 0.2::DOUBLE AND q < 0.30000000000000004::DOUBLE THEN 2
                 WHEN q >= 0.1::DOUBLE AND q < 0.2::DOUBLE THEN 1
                 WHEN q >= 0.0::DOUBLE AND q < 0.1::DOUBLE THEN 0 END AS qbin,
                  CASE WHEN p >= 0.9::DOUBLE AND p <= 1.0::DOUBLE THEN 9
                 WHEN p >= 0.8::DOUBLE AND p < 0.9::DOUBLE THEN 8
                 WHEN p >= 0.7000000000000001::DOUBLE AND p < 0.8::DOUBLE THEN 7
                 WHEN p >= 0.6000000000000001::DOUBLE AND p < 0.7000000000000001::DOUBLE THEN 6
                 WHEN p >= 0.5::DOUBLE AND p < 0.6000000000000001::DOUBLE THEN 5
                 WHEN p >= 0.4::DOUBLE AND p < 0.5::DOUBLE THEN 4
                 WHEN p >= 0.30000000000000004::DOUBLE AND p < 0.4::DOUBLE THEN 3
                 WHEN p >= 0.2::DOUBLE AND p < 0.30000000000000004::DOUBLE THEN 2
                 WHEN p >= 0.1::DOUBLE AND p < 0.2::DOUBLE THEN 1
                 WHEN p >= 0.0::DOUBLE AND p < 0.1::DOUBLE THEN 0 END AS pbin FROM s),
     gq AS (SELECT qbin AS bin, count(*) AS n, avg(q) AS mv, avg(y) AS my FROM b GROUP BY qbin),
     gp AS (SELECT pbin AS bin, count(*) AS n, avg(p) AS mv, avg(y) AS my FROM b GROUP BY pbin)
SELECT (SELECT count(*) FROM s) AS rows,
       (SELECT avg(pow(fraud_probability - y, 2)) FROM s) AS brier_raw,
       (SELECT avg(pow(calibrated_probability - y, 2)) FROM s) AS brier_calibrated,
       (SELECT coalesce(sum(n * abs(my - mv)) FILTER (WHERE bin IS NOT NULL) / sum(n)::DOUBLE, 0.0) FROM gp) AS ece_raw,
       (SELECT coalesce(sum(n * abs(my - mv)) FILTER (WHERE bin IS NOT NULL) / sum(n)::DOUBLE, 0.0) FROM gq) AS ece_calibrated
