-- Validation vs replay category union and total variation distance per text column.
WITH j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM card_txn t LEFT JOIN card_identity i USING (TransactionID)),
     o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS i, count(*) OVER () AS n FROM j),
     c1 AS (SELECT *, greatest(1, floor(n * 0.6::DOUBLE)::BIGINT) AS a FROM o),
     c2 AS (SELECT *, greatest(a + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE))::BIGINT) AS b FROM c1),
     c3 AS (SELECT *, least(greatest(b + 1, floor(n * (0.6::DOUBLE + 0.15::DOUBLE + 0.15::DOUBLE))::BIGINT), n - 1) AS c FROM c2),
     sp AS (SELECT TransactionID, CASE WHEN i < b THEN NULL WHEN i < c THEN 'reference' ELSE 'current' END AS side FROM c3),
     x AS (SELECT j.*, sp.side FROM j JOIN sp USING (TransactionID) WHERE sp.side IS NOT NULL),
     tl AS (SELECT * FROM (SELECT side, coalesce("ProductCD", '<missing>') AS "ProductCD", coalesce("card4", '<missing>') AS "card4", coalesce("card6", '<missing>') AS "card6", coalesce("P_emaildomain", '<missing>') AS "P_emaildomain", coalesce("R_emaildomain", '<missing>') AS "R_emaildomain", coalesce("M4", '<missing>') AS "M4", coalesce("M6", '<missing>') AS "M6", coalesce("id_12", '<missing>') AS "id_12", coalesce("id_30", '<missing>') AS "id_30", coalesce("id_31", '<missing>') AS "id_31", coalesce("id_33", '<missing>') AS "id_33", coalesce("id_38", '<missing>') AS "id_38", coalesce("DeviceType", '<missing>') AS "DeviceType", coalesce("DeviceInfo", '<missing>') AS "DeviceInfo" FROM x) UNPIVOT INCLUDE NULLS (category FOR column_name IN ("ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M4", "M6", "id_12", "id_30", "id_31", "id_33", "id_38", "DeviceType", "DeviceInfo"))),
     tot AS (SELECT side, count(*) AS rows FROM x GROUP BY side),
     sh AS (SELECT tl.side, column_name, category, count(*)::DOUBLE / any_value(tot.rows) AS share FROM tl JOIN tot USING (side) GROUP BY ALL),
     al AS (SELECT coalesce(r.column_name, c.column_name) AS column_name, coalesce(r.category, c.category) AS category,
                   coalesce(r.share, 0.0) AS rs, coalesce(c.share, 0.0) AS cs
            FROM (SELECT * FROM sh WHERE side = 'reference') r
            FULL JOIN (SELECT * FROM sh WHERE side = 'current') c ON r.column_name = c.column_name AND r.category = c.category),
     cd AS (SELECT column_name, list_sort(list(category)) AS categories, 0.5 * sum(abs(rs - cs)) AS total_variation_distance
            FROM al GROUP BY column_name)
SELECT column_name, categories, total_variation_distance FROM cd
