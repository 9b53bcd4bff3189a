-- Share of each decision among the 500 newest stored predictions.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     l AS (SELECT * FROM store ORDER BY scored_at DESC, event_id DESC LIMIT 500)
SELECT decision, count(*) AS count, count(*)::DOUBLE / (SELECT count(*) FROM l) AS rate FROM l GROUP BY decision
