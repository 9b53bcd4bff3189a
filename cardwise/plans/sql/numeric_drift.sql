-- Validation (reference) vs replay (current) means of the numeric columns of the joined table.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2),
     sp AS (SELECT TransactionID, CASE WHEN i < b THEN NULL WHEN i < c THEN 'reference' ELSE 'current' END AS side FROM c3),
     x AS (SELECT j.*, sp.side FROM j JOIN sp USING (TransactionID) WHERE sp.side IS NOT NULL),
     nm AS (SELECT side, avg("TransactionID") FILTER (WHERE NOT isnan("TransactionID"::DOUBLE)) AS "m_TransactionID",
                  avg("isFraud") FILTER (WHERE NOT isnan("isFraud"::DOUBLE)) AS "m_isFraud",
                  avg("TransactionDT") FILTER (WHERE NOT isnan("TransactionDT"::DOUBLE)) AS "m_TransactionDT",
                  avg("TransactionAmt") FILTER (WHERE NOT isnan("TransactionAmt"::DOUBLE)) AS "m_TransactionAmt",
                  avg("card1") FILTER (WHERE NOT isnan("card1"::DOUBLE)) AS "m_card1",
                  avg("card2") FILTER (WHERE NOT isnan("card2"::DOUBLE)) AS "m_card2",
                  avg("card3") FILTER (WHERE NOT isnan("card3"::DOUBLE)) AS "m_card3",
                  avg("card5") FILTER (WHERE NOT isnan("card5"::DOUBLE)) AS "m_card5",
                  avg("addr1") FILTER (WHERE NOT isnan("addr1"::DOUBLE)) AS "m_addr1",
                  avg("addr2") FILTER (WHERE NOT isnan("addr2"::DOUBLE)) AS "m_addr2",
                  avg("dist1") FILTER (WHERE NOT isnan("dist1"::DOUBLE)) AS "m_dist1",
                  avg("C1") FILTER (WHERE NOT isnan("C1"::DOUBLE)) AS "m_C1",
                  avg("C2") FILTER (WHERE NOT isnan("C2"::DOUBLE)) AS "m_C2",
                  avg("C13") FILTER (WHERE NOT isnan("C13"::DOUBLE)) AS "m_C13",
                  avg("D1") FILTER (WHERE NOT isnan("D1"::DOUBLE)) AS "m_D1",
                  avg("D15") FILTER (WHERE NOT isnan("D15"::DOUBLE)) AS "m_D15",
                  avg("V258") FILTER (WHERE NOT isnan("V258"::DOUBLE)) AS "m_V258",
                  avg("id_01") FILTER (WHERE NOT isnan("id_01"::DOUBLE)) AS "m_id_01",
                  avg("id_02") FILTER (WHERE NOT isnan("id_02"::DOUBLE)) AS "m_id_02",
                  avg("id_19") FILTER (WHERE NOT isnan("id_19"::DOUBLE)) AS "m_id_19" FROM x GROUP BY side),
     nl AS (SELECT * FROM nm UNPIVOT INCLUDE NULLS (mean FOR column_name IN ("m_TransactionID", "m_isFraud", "m_TransactionDT", "m_TransactionAmt", "m_card1", "m_card2", "m_card3", "m_card5", "m_addr1", "m_addr2", "m_dist1", "m_C1", "m_C2", "m_C13", "m_D1", "m_D15", "m_V258", "m_id_01", "m_id_02", "m_id_19"))),
     nd AS (SELECT replace(r.column_name, 'm_', '') AS column_name, r.mean AS reference_mean, c.mean AS current_mean,
                   c.mean - r.mean AS mean_difference
            FROM (SELECT * FROM nl WHERE side = 'reference') r FULL JOIN (SELECT * FROM nl WHERE side = 'current') c USING (column_name))
SELECT column_name, reference_mean, current_mean, mean_difference FROM nd
