-- Drift report rows between the validation (reference) and replay (current) splits.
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
            FROM (SELECT * FROM nl WHERE side = 'reference') r FULL JOIN (SELECT * FROM nl WHERE side = 'current') c USING (column_name)),
     tl AS (SELECT * FROM (SELECT side, coalesce("ProductCD", '<missing>') AS "ProductCD", coalesce("card4", '<missing>') AS "card4", coalesce("card6", '<missing>') AS "card6", coalesce("P_emaildomain", '<missing>') AS "P_emaildomain", coalesce("R_emaildomain", '<missing>') AS "R_emaildomain", coalesce("M4", '<missing>') AS "M4", coalesce("M6", '<missing>') AS "M6", coalesce("id_12", '<missing>') AS "id_12", coalesce("id_30", '<missing>') AS "id_30", coalesce("id_31", '<missing>') AS "id_31", coalesce("id_33", '<missing>') AS "id_33", coalesce("id_38", '<missing>') AS "id_38", coalesce("DeviceType", '<missing>') AS "DeviceType", coalesce("DeviceInfo", '<missing>') AS "DeviceInfo" FROM x) UNPIVOT INCLUDE NULLS (category FOR column_name IN ("ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M4", "M6", "id_12", "id_30", "id_31", "id_33", "id_38", "DeviceType", "DeviceInfo"))),
     tot AS (SELECT side, count(*) AS rows FROM x GROUP BY side),
     sh AS (SELECT tl.side, column_name, category, count(*)::DOUBLE / any_value(tot.rows) AS share FROM tl JOIN tot USING (side) GROUP BY ALL),
     al AS (SELECT coalesce(r.column_name, c.column_name) AS column_name, coalesce(r.category, c.category) AS category,
                   coalesce(r.share, 0.0) AS rs, coalesce(c.share, 0.0) AS cs
            FROM (SELECT * FROM sh WHERE side = 'reference') r
            FULL JOIN (SELECT * FROM sh WHERE side = 'current') c ON r.column_name = c.column_name AND r.category = c.category),
     cd AS (SELECT column_name, list_sort(list(category)) AS categories, 0.5 * sum(abs(rs - cs)) AS total_variation_distance
            FROM al GROUP BY column_name),
     ms AS (SELECT side, avg(CASE WHEN "TransactionID" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_TransactionID",
                  avg(CASE WHEN "isFraud" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_isFraud",
                  avg(CASE WHEN "TransactionDT" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_TransactionDT",
                  avg(CASE WHEN "TransactionAmt" IS NULL OR isnan("TransactionAmt") THEN 1.0 ELSE 0.0 END) AS "m_TransactionAmt",
                  avg(CASE WHEN "ProductCD" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_ProductCD",
                  avg(CASE WHEN "card1" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_card1",
                  avg(CASE WHEN "card2" IS NULL OR isnan("card2") THEN 1.0 ELSE 0.0 END) AS "m_card2",
                  avg(CASE WHEN "card3" IS NULL OR isnan("card3") THEN 1.0 ELSE 0.0 END) AS "m_card3",
                  avg(CASE WHEN "card4" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_card4",
                  avg(CASE WHEN "card5" IS NULL OR isnan("card5") THEN 1.0 ELSE 0.0 END) AS "m_card5",
                  avg(CASE WHEN "card6" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_card6",
                  avg(CASE WHEN "addr1" IS NULL OR isnan("addr1") THEN 1.0 ELSE 0.0 END) AS "m_addr1",
                  avg(CASE WHEN "addr2" IS NULL OR isnan("addr2") THEN 1.0 ELSE 0.0 END) AS "m_addr2",
                  avg(CASE WHEN "dist1" IS NULL OR isnan("dist1") THEN 1.0 ELSE 0.0 END) AS "m_dist1",
                  avg(CASE WHEN "P_emaildomain" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_P_emaildomain",
                  avg(CASE WHEN "R_emaildomain" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_R_emaildomain",
                  avg(CASE WHEN "C1" IS NULL OR isnan("C1") THEN 1.0 ELSE 0.0 END) AS "m_C1",
                  avg(CASE WHEN "C2" IS NULL OR isnan("C2") THEN 1.0 ELSE 0.0 END) AS "m_C2",
                  avg(CASE WHEN "C13" IS NULL OR isnan("C13") THEN 1.0 ELSE 0.0 END) AS "m_C13",
                  avg(CASE WHEN "D1" IS NULL OR isnan("D1") THEN 1.0 ELSE 0.0 END) AS "m_D1",
                  avg(CASE WHEN "D15" IS NULL OR isnan("D15") THEN 1.0 ELSE 0.0 END) AS "m_D15",
                  avg(CASE WHEN "M4" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_M4",
                  avg(CASE WHEN "M6" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_M6",
                  avg(CASE WHEN "V258" IS NULL OR isnan("V258") THEN 1.0 ELSE 0.0 END) AS "m_V258",
                  avg(CASE WHEN "id_01" IS NULL OR isnan("id_01") THEN 1.0 ELSE 0.0 END) AS "m_id_01",
                  avg(CASE WHEN "id_02" IS NULL OR isnan("id_02") THEN 1.0 ELSE 0.0 END) AS "m_id_02",
                  avg(CASE WHEN "id_12" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_id_12",
                  avg(CASE WHEN "id_19" IS NULL OR isnan("id_19") THEN 1.0 ELSE 0.0 END) AS "m_id_19",
                  avg(CASE WHEN "id_30" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_id_30",
                  avg(CASE WHEN "id_31" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_id_31",
                  avg(CASE WHEN "id_33" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_id_33",
                  avg(CASE WHEN "id_38" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_id_38",
                  avg(CASE WHEN "DeviceType" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_DeviceType",
                  avg(CASE WHEN "DeviceInfo" IS NULL THEN 1.0 ELSE 0.0 END) AS "m_DeviceInfo" FROM x GROUP BY side),
     ml AS (SELECT * FROM ms UNPIVOT INCLUDE NULLS (rate FOR column_name IN ("m_TransactionID", "m_isFraud", "m_TransactionDT", "m_TransactionAmt", "m_ProductCD", "m_card1", "m_card2", "m_card3", "m_card4", "m_card5", "m_card6", "m_addr1", "m_addr2", "m_dist1", "m_P_emaildomain", "m_R_emaildomain", "m_C1", "m_C2", "m_C13", "m_D1", "m_D15", "m_M4", "m_M6", "m_V258", "m_id_01", "m_id_02", "m_id_12", "m_id_19", "m_id_30", "m_id_31", "m_id_33", "m_id_38", "m_DeviceType", "m_DeviceInfo"))),
     sides AS (SELECT * FROM (VALUES ('reference'), ('current')) v(side))
SELECT 'rows' AS section, NULL::VARCHAR AS column_name, sides.side || '_rows' AS metric, count(x.TransactionID)::DOUBLE AS value
FROM sides LEFT JOIN x ON x.side = sides.side GROUP BY sides.side
UNION ALL SELECT 'missingness', replace(column_name, 'm_', ''), side, rate FROM ml
UNION ALL SELECT 'numeric_drift', column_name, 'reference_mean', reference_mean FROM nd
UNION ALL SELECT 'numeric_drift', column_name, 'current_mean', current_mean FROM nd
UNION ALL SELECT 'numeric_drift', column_name, 'mean_difference', mean_difference FROM nd
UNION ALL SELECT 'categorical_drift', column_name, 'total_variation_distance', total_variation_distance FROM cd
