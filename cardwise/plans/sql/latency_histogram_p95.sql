-- Histogram-estimated p95 latency per five-minute window.
WITH r AS (SELECT (epoch_us(scored_at) // 300000000) * 300000000 AS start_us, latency_ms FROM decision_log),
     g AS (SELECT start_us, count(*) AS requests, 0.95::DOUBLE * count(*) AS rk,
                  count(*) FILTER (WHERE latency_ms <= 5.0::DOUBLE) AS le0,
                  count(*) FILTER (WHERE latency_ms <= 10.0::DOUBLE) AS le1,
                  count(*) FILTER (WHERE latency_ms <= 25.0::DOUBLE) AS le2,
                  count(*) FILTER (WHERE latency_ms <= 50.0::DOUBLE) AS le3,
                  count(*) FILTER (WHERE latency_ms <= 100.0::DOUBLE) AS le4,
                  count(*) FILTER (WHERE latency_ms <= 250.0::DOUBLE) AS le5,
                  count(*) FILTER (WHERE latency_ms <= 500.0::DOUBLE) AS le6,
                  count(*) FILTER (WHERE latency_ms <= 1000.0::DOUBLE) AS le7
           FROM r GROUP BY start_us)
SELECT make_timestamp(start_us) AS window_start, requests, CASE WHEN le0 >= rk THEN 0.0::DOUBLE + (5.0::DOUBLE - 0.0::DOUBLE) * (rk - 0) / (le0 - 0) WHEN le1 >= rk THEN 5.0::DOUBLE + (10.0::DOUBLE - 5.0::DOUBLE) * (rk - le0) / (le1 - le0) WHEN le2 >= rk THEN 10.0::DOUBLE + (25.0::DOUBLE - 10.0::DOUBLE) * (rk - le1) / (le2 - le1) WHEN le3 >= rk THEN 25.0::DOUBLE + (50.0::DOUBLE - 25.0::DOUBLE) * (rk - le2) / (le3 - le2) WHEN le4 >= rk THEN 50.0::DOUBLE + (100.0::DOUBLE - 50.0::DOUBLE) * (rk - le3) / (le4 - le3) WHEN le5 >= rk THEN 100.0::DOUBLE + (250.0::DOUBLE - 100.0::DOUBLE) * (rk - le4) / (le5 - le4) WHEN le6 >= rk THEN 250.0::DOUBLE + (500.0::DOUBLE - 250.0::DOUBLE) * (rk - le5) / (le6 - le5) WHEN le7 >= rk THEN 500.0::DOUBLE + (1000.0::DOUBLE - 500.0::DOUBLE) * (rk - le6) / (le7 - le6) ELSE 1000.0::DOUBLE END AS p95_ms FROM g
