-- Dashboard percentages and nearest-rank p95 latency of the 100 newest predictions.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     l AS (SELECT * FROM store ORDER BY scored_at DESC, event_id DESC LIMIT 100),
     a AS (SELECT count(*) AS n, count(*) FILTER (WHERE decision = 'approve') AS ap, count(*) FILTER (WHERE decision = 'review') AS rv,
                  count(*) FILTER (WHERE decision = 'block') AS bl, list_sort(list(latency_ms)) AS lat FROM l)
SELECT CASE WHEN n > 0 THEN floor(100.0::DOUBLE * ap / n + 0.5::DOUBLE) ELSE 0 END::INTEGER AS approve_pct,
       CASE WHEN n > 0 THEN floor(100.0::DOUBLE * rv / n + 0.5::DOUBLE) ELSE 0 END::INTEGER AS review_pct,
       CASE WHEN n > 0 THEN floor(100.0::DOUBLE * bl / n + 0.5::DOUBLE) ELSE 0 END::INTEGER AS block_pct,
       CASE WHEN n > 0 THEN floor(lat[least(n, ceil(0.95::DOUBLE * n))::BIGINT] + 0.5::DOUBLE) ELSE 0 END::BIGINT AS p95_latency_ms
FROM a
