-- Reliability table of logged calibrated probabilities.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     b AS (SELECT q, y, CASE WHEN q >= 0.9::DOUBLE AND q <= 1.0::DOUBLE THEN 9
                 WHEN q >= 0.8::DOUBLE AND q < 0.9::DOUBLE THEN 8
                 WHEN q >= 0.7000000000000001::DOUBLE AND q < 0.8::DOUBLE THEN 7
                 WHEN q >= 0.6000000000000001::DOUBLE AND q < 0.7000000000000001::DOUBLE THEN 6
                 WHEN q >= 0.5::DOUBLE AND q < 0.6000000000000001::DOUBLE THEN 5
                 WHEN q >= 0.4::DOUBLE AND q < 0.5::DOUBLE THEN 4
                 WHEN q >= 0.30000000000000004::DOUBLE AND q < 0.4::DOUBLE THEN 3
                 WHEN q >= 0.2::DOUBLE AND q < 0.30000000000000004::DOUBLE THEN 2
                 WHEN q >= 0.1::DOUBLE AND q < 0.2::DOUBLE THEN 1
                 WHEN q >= 0.0::DOUBLE AND q < 0.1::DOUBLE THEN 0 END AS bin FROM (SELECT calibrated_probability AS q, y FROM s))
SELECT bin::INTEGER AS bin, count(*) AS rows, avg(q) AS mean_predicted, avg(y) AS observed_rate
FROM b WHERE bin IS NOT NULL GROUP BY bin
