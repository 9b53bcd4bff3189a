-- Missing (null or NaN) count and share per column of the joined table.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     m AS (
    SELECT 'TransactionID' AS column_name, 0 AS pos, count(*) FILTER (WHERE j."TransactionID" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'isFraud' AS column_name, 1 AS pos, count(*) FILTER (WHERE j."isFraud" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'TransactionDT' AS column_name, 2 AS pos, count(*) FILTER (WHERE j."TransactionDT" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'TransactionAmt' AS column_name, 3 AS pos, count(*) FILTER (WHERE j."TransactionAmt" IS NULL OR isnan(j."TransactionAmt")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'ProductCD' AS column_name, 4 AS pos, count(*) FILTER (WHERE j."ProductCD" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card1' AS column_name, 5 AS pos, count(*) FILTER (WHERE j."card1" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card2' AS column_name, 6 AS pos, count(*) FILTER (WHERE j."card2" IS NULL OR isnan(j."card2")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card3' AS column_name, 7 AS pos, count(*) FILTER (WHERE j."card3" IS NULL OR isnan(j."card3")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card4' AS column_name, 8 AS pos, count(*) FILTER (WHERE j."card4" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card5' AS column_name, 9 AS pos, count(*) FILTER (WHERE j."card5" IS NULL OR isnan(j."card5")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'card6' AS column_name, 10 AS pos, count(*) FILTER (WHERE j."card6" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'addr1' AS column_name, 11 AS pos, count(*) FILTER (WHERE j."addr1" IS NULL OR isnan(j."addr1")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'addr2' AS column_name, 12 AS pos, count(*) FILTER (WHERE j."addr2" IS NULL OR isnan(j."addr2")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'dist1' AS column_name, 13 AS pos, count(*) FILTER (WHERE j."dist1" IS NULL OR isnan(j."dist1")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'P_emaildomain' AS column_name, 14 AS pos, count(*) FILTER (WHERE j."P_emaildomain" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'R_emaildomain' AS column_name, 15 AS pos, count(*) FILTER (WHERE j."R_emaildomain" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'C1' AS column_name, 16 AS pos, count(*) FILTER (WHERE j."C1" IS NULL OR isnan(j."C1")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'C2' AS column_name, 17 AS pos, count(*) FILTER (WHERE j."C2" IS NULL OR isnan(j."C2")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'C13' AS column_name, 18 AS pos, count(*) FILTER (WHERE j."C13" IS NULL OR isnan(j."C13")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'D1' AS column_name, 19 AS pos, count(*) FILTER (WHERE j."D1" IS NULL OR isnan(j."D1")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'D15' AS column_name, 20 AS pos, count(*) FILTER (WHERE j."D15" IS NULL OR isnan(j."D15")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'M4' AS column_name, 21 AS pos, count(*) FILTER (WHERE j."M4" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'M6' AS column_name, 22 AS pos, count(*) FILTER (WHERE j."M6" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'V258' AS column_name, 23 AS pos, count(*) FILTER (WHERE j."V258" IS NULL OR isnan(j."V258")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_01' AS column_name, 24 AS pos, count(*) FILTER (WHERE j."id_01" IS NULL OR isnan(j."id_01")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_02' AS column_name, 25 AS pos, count(*) FILTER (WHERE j."id_02" IS NULL OR isnan(j."id_02")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_12' AS column_name, 26 AS pos, count(*) FILTER (WHERE j."id_12" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_19' AS column_name, 27 AS pos, count(*) FILTER (WHERE j."id_19" IS NULL OR isnan(j."id_19")) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_30' AS column_name, 28 AS pos, count(*) FILTER (WHERE j."id_30" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_31' AS column_name, 29 AS pos, count(*) FILTER (WHERE j."id_31" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_33' AS column_name, 30 AS pos, count(*) FILTER (WHERE j."id_33" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'id_38' AS column_name, 31 AS pos, count(*) FILTER (WHERE j."id_38" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'DeviceType' AS column_name, 32 AS pos, count(*) FILTER (WHERE j."DeviceType" IS NULL) AS missing_count, count(*) AS n FROM j
    UNION ALL
    SELECT 'DeviceInfo' AS column_name, 33 AS pos, count(*) FILTER (WHERE j."DeviceInfo" IS NULL) AS missing_count, count(*) AS n FROM j)
SELECT column_name, missing_count::BIGINT AS missing_count,
       CASE WHEN n = 0 THEN 0.0 ELSE missing_count::DOUBLE / n END AS missing_rate,
       row_number() OVER (ORDER BY CASE WHEN n = 0 THEN 0.0 ELSE missing_count::DOUBLE / n END DESC, missing_count DESC, pos ASC)::INTEGER AS ordinal
FROM m
