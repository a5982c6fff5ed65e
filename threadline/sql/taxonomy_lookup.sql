-- Predicted intents validated against the taxonomy (unknown -> general_feedback) with its attributes.
WITH p AS (SELECT DISTINCT system, case_id, intent FROM system_predictions),
v AS (
  SELECT p.*, CASE WHEN p.intent IN (SELECT intent FROM taxonomy) THEN p.intent ELSE 'general_feedback' END AS valid_intent
  FROM p
)
SELECT v.system, v.case_id, v.intent, v.valid_intent, x.sensitive, x.default_routing
FROM v LEFT JOIN taxonomy x ON x.intent = v.valid_intent
