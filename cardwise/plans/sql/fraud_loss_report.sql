-- Money lost, saved and turned away for every mix of four dimensions.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     s AS (SELECT coalesce(t.ProductCD, 'missing') AS ProductCD, coalesce(t.P_emaildomain, 'missing') AS P_emaildomain,
                  coalesce(i.DeviceType, 'missing') AS DeviceType, strftime(store.scored_at, '%Y-%m') AS month,
                  t.TransactionAmt AS amount, t.isFraud AS y, store.decision
           FROM store JOIN card_txn t ON store.transaction_id = t.TransactionID LEFT JOIN card_identity i USING (TransactionID))
SELECT ProductCD, P_emaildomain, DeviceType, month, count(*) AS transactions, count(*) FILTER (WHERE y = 1) AS frauds,
       coalesce(sum(amount) FILTER (WHERE y = 1 AND decision = 'approve'), 0) AS lost_amount,
       coalesce(sum(amount) FILTER (WHERE y = 1 AND decision IN ('review', 'block')), 0) AS stopped_amount,
       coalesce(sum(amount) FILTER (WHERE y = 0 AND decision = 'block'), 0) AS turned_away_amount
FROM s GROUP BY CUBE (ProductCD, P_emaildomain, DeviceType, month)
