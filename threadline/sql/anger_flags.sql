-- Router and labeller anger patterns matched case-insensitively with Unicode word bounds.
WITH c AS (SELECT case_id, min(customer_text) AS t FROM eval_cases GROUP BY case_id),
r AS (
  SELECT ruleset,
         replace(replace(replace(pattern, '\b(', '(?:^|[^\p{L}\p{N}_])('), ')\b', ')(?:[^\p{L}\p{N}_]|$)'), '\d', '\p{Nd}') AS p
  FROM intent_rules WHERE ruleset IN ('anger_router', 'anger_label')
)
SELECT c.case_id,
       coalesce(bool_or(r.ruleset = 'anger_router' AND regexp_matches(c.t, r.p, 'i')), false) AS angry_router,
       coalesce(bool_or(r.ruleset = 'anger_label' AND regexp_matches(c.t, r.p, 'i')), false) AS angry_label
FROM c LEFT JOIN r ON true GROUP BY c.case_id
