-- Per system mean judge scores (overall and four dimensions), rounded to 2.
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
SELECT system, round(avg(judge_scores.overall_score), 2) AS overall,
       round(avg(judge_scores.correctness_groundedness), 2) AS correctness_groundedness,
       round(avg(judge_scores.tone_brand_fit), 2) AS tone_brand_fit,
       round(avg(judge_scores.completeness), 2) AS completeness,
       round(avg(judge_scores.actionability), 2) AS actionability
FROM pairs GROUP BY system
