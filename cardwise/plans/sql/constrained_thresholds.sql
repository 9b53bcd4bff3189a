-- Best-ranked grid pair with false-block rate <= 0.02, review rate <= 0.30, block precision >= 0.20.
WITH grid AS (SELECT a.v AS approve_threshold, a.i AS ai, b.v AS block_threshold, b.i AS bi
              FROM (VALUES (0.01::DOUBLE, 0), (0.02::DOUBLE, 1), (0.05::DOUBLE, 2), (0.10::DOUBLE, 3), (0.20::DOUBLE, 4)) a(v, i),
                   (VALUES (0.50::DOUBLE, 0), (0.60::DOUBLE, 1), (0.70::DOUBLE, 2), (0.80::DOUBLE, 3), (0.90::DOUBLE, 4)) b(v, i)
              WHERE a.v < b.v),
     store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     d AS (SELECT g.approve_threshold, g.block_threshold, g.ai, g.bi, s.ProductCD, s.y,
                  CASE WHEN s.calibrated_probability >= g.block_threshold THEN 'block'
                       WHEN s.calibrated_probability <= g.approve_threshold THEN 'approve' ELSE 'review' END AS decision
           FROM grid g, s),
     m AS (SELECT approve_threshold, block_threshold, ai, bi, count(*) AS n,
                  count(*) FILTER (WHERE y = 1) AS frauds, count(*) FILTER (WHERE y <> 1) AS legit,
                  count(*) FILTER (WHERE decision = 'block') AS blocked, count(*) FILTER (WHERE decision = 'review') AS reviewed,
                  count(*) FILTER (WHERE decision = 'block' AND y = 1) AS bf, count(*) FILTER (WHERE decision = 'block' AND y <> 1) AS bl
           FROM d GROUP BY approve_threshold, block_threshold, ai, bi),
     r AS (SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE reviewed::DOUBLE / n END AS review_rate,
                  CASE WHEN blocked = 0 THEN 0.0 ELSE bf::DOUBLE / blocked END AS block_precision,
                  CASE WHEN frauds = 0 THEN 0.0 ELSE bf::DOUBLE / frauds END AS block_recall,
                  CASE WHEN legit = 0 THEN 0.0 ELSE bl::DOUBLE / legit END AS false_block_rate,
                  100.0 * bf - 25.0 * bl - 5.0 * reviewed AS expected_utility FROM m),
     k AS (SELECT *, row_number() OVER (ORDER BY expected_utility DESC, block_recall DESC, false_block_rate ASC, ai, bi)::INTEGER AS rank FROM r)
SELECT rank, approve_threshold, block_threshold, false_block_rate, review_rate, block_precision, expected_utility
FROM k WHERE false_block_rate <= 0.02::DOUBLE AND review_rate <= 0.30::DOUBLE AND block_precision >= 0.20::DOUBLE
ORDER BY rank LIMIT 1
