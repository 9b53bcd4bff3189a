-- Decision measures at approve 0.2 / block 0.8 on logged calibrated probabilities.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT store.*, t.isFraud AS y, t.ProductCD FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID),
     d AS (SELECT y, CASE WHEN calibrated_probability <= 0.2::DOUBLE THEN 'approve'
                          WHEN calibrated_probability >= 0.8::DOUBLE THEN 'block' ELSE 'review' END AS decision FROM s),
     c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS frauds, count(*) FILTER (WHERE y <> 1) AS legit,
                  count(*) FILTER (WHERE decision = 'approve') AS approved, count(*) FILTER (WHERE decision = 'review') AS reviewed,
                  count(*) FILTER (WHERE decision = 'block') AS blocked,
                  count(*) FILTER (WHERE decision = 'approve' AND y = 1) AS af, count(*) FILTER (WHERE decision = 'review' AND y = 1) AS rf,
                  count(*) FILTER (WHERE decision = 'block' AND y = 1) AS bf, count(*) FILTER (WHERE decision = 'block' AND y <> 1) AS bl
           FROM d)
SELECT approved AS approve_count, reviewed AS review_count, blocked AS block_count,
       CASE WHEN n = 0 THEN 0.0 ELSE approved::DOUBLE / n END AS approve_rate,
       CASE WHEN n = 0 THEN 0.0 ELSE reviewed::DOUBLE / n END AS review_rate,
       CASE WHEN n = 0 THEN 0.0 ELSE blocked::DOUBLE / n END AS block_rate,
       CASE WHEN blocked = 0 THEN 0.0 ELSE bf::DOUBLE / blocked END AS block_precision,
       CASE WHEN frauds = 0 THEN 0.0 ELSE bf::DOUBLE / frauds END AS block_recall,
       CASE WHEN frauds = 0 THEN 0.0 ELSE rf::DOUBLE / frauds END AS review_fraud_capture_rate,
       CASE WHEN approved = 0 THEN 0.0 ELSE af::DOUBLE / approved END AS approval_fraud_rate,
       CASE WHEN legit = 0 THEN 0.0 ELSE bl::DOUBLE / legit END AS false_block_rate,
       100.0 * bf - 25.0 * bl - 5.0 * reviewed AS expected_utility
FROM c
