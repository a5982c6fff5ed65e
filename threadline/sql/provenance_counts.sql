-- Live versus fallback judgements per system with a token and cost estimate.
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
c AS (SELECT system, count(*) AS n, count(*) FILTER (WHERE judge_scores.judge_mode = 'llm_live') AS live FROM latest GROUP BY system)
SELECT system, n::BIGINT AS n, live::BIGINT AS live, (n - live)::BIGINT AS fallback, round((n - live) / n, 4) AS fallback_rate,
       (600 * live)::BIGINT AS tokens_in, (120 * live)::BIGINT AS tokens_out,
       round((600 * live * 0.15 + 120 * live * 0.60) / 1000000.0, 6) AS est_cost_usd,
       CASE WHEN live = 0 THEN 'offline' WHEN live = n THEN 'live' ELSE 'mixed' END AS status
FROM c
