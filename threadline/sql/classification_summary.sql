-- Per system accuracy, macro precision / recall / F1 and support-weighted F1.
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
counts AS (
  SELECT system, label, sum(s)::BIGINT AS support, sum(p)::BIGINT AS predicted, sum(tp)::BIGINT AS tp FROM (
    SELECT system, gold_intent AS label, 1 AS s, 0 AS p, CASE WHEN gold_intent = intent THEN 1 ELSE 0 END AS tp FROM pairs
    UNION ALL
    SELECT system, intent, 0, 1, 0 FROM pairs
  ) GROUP BY system, label
),
rates AS (
  SELECT *, coalesce(tp / nullif(predicted, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall FROM counts
),
pc AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM rates),
macro AS (
  SELECT system, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
         coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0) AS wf
  FROM pc GROUP BY system
),
acc AS (SELECT system, count(*)::BIGINT AS n, avg(CASE WHEN intent = gold_intent THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY system)
SELECT system, n, round(accuracy, 4) AS accuracy, round(mp, 4) AS macro_precision, round(mr, 4) AS macro_recall,
       round(mf, 4) AS macro_f1, round(wf, 4) AS weighted_f1
FROM acc JOIN macro USING (system)
