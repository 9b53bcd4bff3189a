-- Stored decisions against the policy in force when they were made.
WITH store AS (
         SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, scored_at DESC) AS rn
             FROM decision_log) WHERE rn = 1),
     spans AS (SELECT version, switched_at, lead(switched_at) OVER (ORDER BY switched_at, switch_id) AS until FROM policy_switches),
     d AS (SELECT s.*, f.version AS policy_in_force, p.approve_threshold AS a, p.block_threshold AS b,
                  (1.0::DOUBLE - fraud_probability) >= (1.0::DOUBLE - p.conformal_threshold) AS legit,
                  fraud_probability >= (1.0::DOUBLE - p.conformal_threshold) AS fraud
           FROM store s LEFT JOIN spans f ON f.switched_at <= s.scored_at AND (f.until IS NULL OR s.scored_at < f.until)
                LEFT JOIN decision_policies p ON p.version = f.version),
     e AS (SELECT *, CASE WHEN a IS NULL OR calibrated_probability IS NULL OR isnan(calibrated_probability)
                               OR calibrated_probability NOT BETWEEN 0 AND 1 THEN NULL
                          WHEN legit AND NOT fraud AND calibrated_probability <= a THEN ['approve', 'low']
                          WHEN fraud AND NOT legit AND calibrated_probability >= b THEN ['block', 'low']
                          WHEN legit = fraud THEN ['review', 'high'] ELSE ['review', 'medium'] END AS expected FROM d)
SELECT event_id, policy_in_force, expected[1] AS expected_decision, expected[2] AS expected_uncertainty,
       CASE WHEN policy_in_force IS NULL THEN 'no_policy'
            WHEN decision_policy_version IS DISTINCT FROM policy_in_force THEN 'wrong_policy'
            WHEN expected IS NULL OR [decision, uncertainty] IS DISTINCT FROM expected THEN 'wrong_decision' ELSE 'ok' END AS finding
FROM e
