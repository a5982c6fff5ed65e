-- Top 8 (gold, predicted) intent confusions per system.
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
pairs AS (SELECT l.*, g.gold_intent, g.gold_decision, g.rubric_checklist FROM latest l JOIN gold g USING (case_id)),
c AS (SELECT system, gold_intent, intent AS pred_intent, count(*)::BIGINT AS count FROM pairs WHERE intent IS DISTINCT FROM gold_intent GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY system ORDER BY count DESC, gold_intent, pred_intent) AS rank FROM c)
SELECT system, rank::INTEGER AS rank, gold_intent, pred_intent, count FROM r WHERE rank <= 8
