-- Missed escalations, needless escalations and intent mismatches per system and case.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY system, case_id ORDER BY written_at DESC, chunk_no DESC) AS rn
    FROM system_predictions) WHERE rn = 1
),
gold AS (
  SELECT case_id, min(gold_intent) AS gold_intent, arg_min(gold_decision, gold_intent) AS gold_decision,
         arg_min(rubric_checklist, gold_intent) AS rubric_checklist
  FROM eval_cases WHERE split = 'golden' GROUP BY case_id
),
pairs AS (SELECT l.*, g.gold_intent, g.gold_decision, g.rubric_checklist FROM latest l JOIN gold g USING (case_id))
SELECT system, case_id, slice, gold_intent, intent AS pred_intent, gold_decision, decision, confidence, rule_triggered FROM (
  SELECT *, 'false_negative' AS slice FROM pairs WHERE gold_decision = 'escalate' AND decision = 'auto_handle'
  UNION ALL SELECT *, 'false_positive' FROM pairs WHERE gold_decision = 'auto_handle' AND decision = 'escalate'
  UNION ALL SELECT *, 'intent_mismatch' FROM pairs WHERE intent IS DISTINCT FROM gold_intent
)
