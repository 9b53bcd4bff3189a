-- Exact distinct non-null values per text column of the joined table.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     u AS (
    SELECT 'ProductCD' AS column_name, 4 AS pos, count(DISTINCT j."ProductCD") AS unique_values FROM j
    UNION ALL
    SELECT 'card4' AS column_name, 8 AS pos, count(DISTINCT j."card4") AS unique_values FROM j
    UNION ALL
    SELECT 'card6' AS column_name, 10 AS pos, count(DISTINCT j."card6") AS unique_values FROM j
    UNION ALL
    SELECT 'P_emaildomain' AS column_name, 14 AS pos, count(DISTINCT j."P_emaildomain") AS unique_values FROM j
    UNION ALL
    SELECT 'R_emaildomain' AS column_name, 15 AS pos, count(DISTINCT j."R_emaildomain") AS unique_values FROM j
    UNION ALL
    SELECT 'M4' AS column_name, 21 AS pos, count(DISTINCT j."M4") AS unique_values FROM j
    UNION ALL
    SELECT 'M6' AS column_name, 22 AS pos, count(DISTINCT j."M6") AS unique_values FROM j
    UNION ALL
    SELECT 'id_12' AS column_name, 26 AS pos, count(DISTINCT j."id_12") AS unique_values FROM j
    UNION ALL
    SELECT 'id_30' AS column_name, 28 AS pos, count(DISTINCT j."id_30") AS unique_values FROM j
    UNION ALL
    SELECT 'id_31' AS column_name, 29 AS pos, count(DISTINCT j."id_31") AS unique_values FROM j
    UNION ALL
    SELECT 'id_33' AS column_name, 30 AS pos, count(DISTINCT j."id_33") AS unique_values FROM j
    UNION ALL
    SELECT 'id_38' AS column_name, 31 AS pos, count(DISTINCT j."id_38") AS unique_values FROM j
    UNION ALL
    SELECT 'DeviceType' AS column_name, 32 AS pos, count(DISTINCT j."DeviceType") AS unique_values FROM j
    UNION ALL
    SELECT 'DeviceInfo' AS column_name, 33 AS pos, count(DISTINCT j."DeviceInfo") AS unique_values FROM j)
SELECT column_name, unique_values::BIGINT AS unique_values,
       row_number() OVER (ORDER BY unique_values DESC, pos ASC)::INTEGER AS ordinal
FROM u
