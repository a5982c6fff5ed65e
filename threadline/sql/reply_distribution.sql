-- Per system groundedness mean / median / min / max and mean similarity (NULL counts as 0).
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
SELECT system, round(avg(coalesce(groundedness_score, 0.0)), 4) AS mean_groundedness,
       round(median(coalesce(groundedness_score, 0.0)), 4) AS median_groundedness,
       round(min(coalesce(groundedness_score, 0.0)), 4) AS min_groundedness,
       round(max(coalesce(groundedness_score, 0.0)), 4) AS max_groundedness,
       round(avg(coalesce(max_similarity, 0.0)), 4) AS mean_similarity
FROM pairs GROUP BY system
