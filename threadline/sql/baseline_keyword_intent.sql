-- First matching baseline keyword rule by priority (Unicode word bounds), else the general intent.
WITH c AS (SELECT case_id, min(customer_text) AS t FROM eval_cases GROUP BY case_id),
r AS (
  SELECT priority, label,
         replace(replace(replace(pattern, '\b(', '(?:^|[^\p{L}\p{N}_])('), ')\b', ')(?:[^\p{L}\p{N}_]|$)'), '\d', '\p{Nd}') AS p
  FROM intent_rules WHERE ruleset = 'baseline_keyword'
),
hit AS (
  SELECT c.case_id, arg_min(r.label, r.priority) AS label
  FROM c JOIN r ON regexp_matches(c.t, r.p, 'i') GROUP BY c.case_id
)
SELECT c.case_id, coalesce(h.label, 'general_feedback') AS intent,
       CASE WHEN h.label IS NULL THEN 0.35 ELSE 0.60 END::DOUBLE AS confidence,
       CASE WHEN h.label IS NULL THEN 'keyword_fallback' ELSE 'keyword_rule' END AS method
FROM c LEFT JOIN hit h USING (case_id)
