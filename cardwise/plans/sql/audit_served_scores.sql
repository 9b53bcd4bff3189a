-- Served scores against those of the features sent and those of the raw tables, under the model version that answered.
WITH q AS (SELECT r.*, t.TransactionID IS NOT NULL AS known,
                  {'amt': t.TransactionAmt, 'dt': t.TransactionDT::DOUBLE, 'card1': t.card1::DOUBLE, 'addr1': t.addr1, 'product': t.ProductCD,
                   'mail': t.P_emaildomain, 'device': i.DeviceType, 'browser': i.id_31} AS stored,
                  {'amt': r.TransactionAmt, 'dt': r.TransactionDT, 'card1': r.card1::DOUBLE, 'addr1': r.addr1, 'product': r.ProductCD,
                   'mail': r.P_emaildomain, 'device': r.DeviceType, 'browser': r.id_31} AS sent
           FROM score_requests r LEFT JOIN card_txn t ON t.TransactionID = r.transaction_id LEFT JOIN card_identity i ON i.TransactionID = t.TransactionID),
     v AS (SELECT request_id, model_version, 'sent' AS side, unnest(sent) FROM q UNION ALL SELECT request_id, model_version, 'stored', unnest(stored) FROM q WHERE known),
     c AS (SELECT * REPLACE (CASE WHEN NOT isnan(amt) THEN amt END AS amt, CASE WHEN NOT isnan(dt) THEN dt END AS dt,
                             CASE WHEN NOT isnan(addr1) THEN addr1 END AS addr1) FROM v),
     x AS (SELECT request_id, model_version, side, unnest([
                  {'feature': 'TransactionAmt', 'level': NULL, 'x': amt}, {'feature': 'TransactionDT', 'level': NULL, 'x': dt},
                  {'feature': 'card1', 'level': NULL, 'x': card1}, {'feature': 'addr1', 'level': NULL, 'x': addr1},
                  {'feature': 'TransactionAmt_log1p', 'level': NULL, 'x': ln(1 + CASE WHEN amt < 0 THEN 0 ELSE amt END)},
                  {'feature': 'TransactionAmt_cents', 'level': NULL, 'x': (round_even(coalesce(amt, 0) * 100, 0)::BIGINT % 100 + 100) % 100},
                  {'feature': 'has_identity', 'level': NULL, 'x': (device IS NOT NULL OR browser IS NOT NULL)::INTEGER},
                  {'feature': 'missing_addr1', 'level': NULL, 'x': (addr1 IS NULL)::INTEGER},
                  {'feature': 'missing_P_emaildomain', 'level': NULL, 'x': (mail IS NULL)::INTEGER},
                  {'feature': 'missing_DeviceType', 'level': NULL, 'x': (device IS NULL)::INTEGER},
                  {'feature': 'transaction_day', 'level': NULL, 'x': floor(coalesce(dt, 0) / 86400)},
                  {'feature': 'transaction_hour', 'level': NULL, 'x': (floor(coalesce(dt, 0) / 3600)::BIGINT % 24 + 24) % 24},
                  {'feature': 'ProductCD', 'level': coalesce(product, 'missing'), 'x': NULL}, {'feature': 'P_emaildomain', 'level': coalesce(mail, 'missing'), 'x': NULL},
                  {'feature': 'DeviceType', 'level': coalesce(device, 'missing'), 'x': NULL}, {'feature': 'id_31', 'level': coalesce(browser, 'missing'), 'x': NULL},
                  {'feature': 'intercept', 'level': NULL, 'x': NULL}]::STRUCT(feature VARCHAR, "level" VARCHAR, x DOUBLE)[], recursive := true) FROM c),
     t AS (SELECT DISTINCT * FROM model_terms),
     e AS (SELECT request_id, side, x.level IS NULL AS needed, CASE WHEN x.feature = 'intercept' OR x.level IS NOT NULL THEN weight
                                                                     ELSE weight * (coalesce(x, impute_value) - center) / spread END AS part
           FROM x JOIN t ON t.model_version = x.model_version AND t.feature = x.feature AND t.level IS NOT DISTINCT FROM x.level),
     p AS (SELECT request_id, side, CASE WHEN NOT bool_or(needed AND part IS NULL) THEN 1 / (1 + exp(-sum(part))) END AS p FROM e GROUP BY ALL)
SELECT q.request_id, s.p AS recomputed_probability, o.p AS offline_probability,
       coalesce(NOT isnan(fraud_probability) AND abs(fraud_probability - s.p) <= 0.000001, false) AS reproducible,
       CASE WHEN known THEN list_filter([
            CASE WHEN a.amt IS DISTINCT FROM b.amt THEN 'TransactionAmt' END, CASE WHEN a.dt IS DISTINCT FROM b.dt THEN 'TransactionDT' END,
            CASE WHEN a.product IS DISTINCT FROM b.product THEN 'ProductCD' END, CASE WHEN a.card1 IS DISTINCT FROM b.card1 THEN 'card1' END,
            CASE WHEN a.addr1 IS DISTINCT FROM b.addr1 THEN 'addr1' END, CASE WHEN a.mail IS DISTINCT FROM b.mail THEN 'P_emaildomain' END,
            CASE WHEN a.device IS DISTINCT FROM b.device THEN 'DeviceType' END, CASE WHEN a.browser IS DISTINCT FROM b.browser THEN 'id_31' END],
            lambda f: f IS NOT NULL) END AS changed_features
FROM q JOIN c a ON a.request_id = q.request_id AND a.side = 'sent' LEFT JOIN c b ON b.request_id = q.request_id AND b.side = 'stored'
     LEFT JOIN p s ON s.request_id = q.request_id AND s.side = 'sent' LEFT JOIN p o ON o.request_id = q.request_id AND o.side = 'stored'
