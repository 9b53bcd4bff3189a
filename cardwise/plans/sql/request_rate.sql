-- Requests per second over five-minute windows sliding every fifteen seconds.
WITH r AS (SELECT epoch_us(scored_at) AS us FROM decision_log),
     w AS (SELECT (us // 15000000) * 15000000 - k * 15000000 AS start_us FROM r, range(0, 20) t(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS requests, count(*)::DOUBLE / 300.0::DOUBLE AS rate
FROM w GROUP BY start_us
