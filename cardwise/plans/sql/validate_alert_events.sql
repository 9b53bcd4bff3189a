-- Every distinct stored alert record checked against the alert event contract.
WITH a AS (SELECT DISTINCT * FROM alert_log),
     r AS (SELECT alert_id, created_at, list_sort(list_filter([
         CASE WHEN NOT coalesce(length(alert_id) > 0, false) THEN 'alert_id' END,
         CASE WHEN created_at IS NULL THEN 'created_at' END,
         CASE WHEN NOT coalesce(severity IN ('info', 'warning', 'critical'), false) THEN 'severity' END,
         CASE WHEN NOT coalesce(length(alert_type) > 0, false) THEN 'alert_type' END,
         CASE WHEN NOT coalesce(length(message) > 0, false) THEN 'message' END,
         CASE WHEN NOT (metadata IS NULL OR coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                        AND NOT regexp_matches(metadata, '[:\[,]\s*-?(NaN|Infinity)\b|[:\[,]\s*-?[0-9]+(\.[0-9]+)?[eE]\+?(3[1-9][0-9]|[4-9][0-9][0-9]|[0-9]{4,})'), false)) THEN 'metadata' END
     ], lambda x: x IS NOT NULL)) AS failed_rules FROM a)
SELECT alert_id, created_at, len(failed_rules) = 0 AS valid, failed_rules FROM r
