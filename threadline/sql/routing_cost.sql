-- Per system escalation counts, precision / recall / F1 and cost-weighted error (FN 5, FP 1).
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
c AS (
  SELECT system,
         count(*) FILTER (WHERE gold_decision = 'escalate' AND decision = 'escalate')::BIGINT AS tp,
         count(*) FILTER (WHERE gold_decision <> 'escalate' AND decision = 'escalate')::BIGINT AS fp,
         count(*) FILTER (WHERE gold_decision <> 'escalate' AND decision <> 'escalate')::BIGINT AS tn,
         count(*) FILTER (WHERE gold_decision = 'escalate' AND decision <> 'escalate')::BIGINT AS fn,
         count(*) FILTER (WHERE gold_decision = 'auto_handle') AS gold_auto, count(*) AS n
  FROM pairs GROUP BY system
),
r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS rc,
         (5.0 * fn + 1.0 * fp) / n AS ec, 1.0 * gold_auto / n AS ac
  FROM c
)
SELECT system, tp, fp, tn, fn, round(p, 4) AS precision, round(rc, 4) AS recall,
       round(coalesce(2 * p * rc / nullif(p + rc, 0), 0.0), 4) AS f1, round(ec, 4) AS expected_cost,
       round(ac, 4) AS always_escalate_cost, round(1 - ec / nullif(ac, 0), 4) AS cost_reduction_vs_always
FROM r
