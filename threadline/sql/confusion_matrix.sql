-- Dense confusion matrix per system over its label union, zeros included.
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
labels AS (SELECT DISTINCT system, gold_intent AS label FROM pairs UNION SELECT DISTINCT system, intent FROM pairs),
cnt AS (SELECT system, gold_intent AS gold, intent AS predicted, count(*) AS c FROM pairs GROUP BY ALL)
SELECT a.system, a.label AS gold, b.label AS predicted, coalesce(cnt.c, 0)::BIGINT AS count
FROM labels a JOIN labels b ON a.system = b.system
LEFT JOIN cnt ON cnt.system = a.system AND cnt.gold = a.label AND cnt.predicted = b.label
