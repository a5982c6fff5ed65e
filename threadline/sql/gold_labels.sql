-- Gold decision, reason and edge tag from the stratum intent's routing and the labeller's anger rule.
WITH c AS (
  SELECT case_id, arg_min(customer_text, gold_intent) AS t, min(gold_intent) AS gold_intent
  FROM eval_cases GROUP BY case_id
),
a AS (
  SELECT replace(replace(pattern, '\b(', '(?:^|[^\p{L}\p{N}_])('), ')\b', ')(?:[^\p{L}\p{N}_]|$)') AS p
  FROM intent_rules WHERE ruleset = 'anger_label'
),
f AS (
  SELECT c.case_id, c.gold_intent, coalesce(bool_or(regexp_matches(c.t, a.p, 'i')), false) AS angry
  FROM c LEFT JOIN a ON true GROUP BY c.case_id, c.gold_intent
)
SELECT f.case_id,
       CASE WHEN angry THEN 'escalate' ELSE coalesce(x.default_routing, 'auto_handle') END AS gold_decision,
       CASE WHEN angry THEN 'customer_frustration' ELSE 'default_routing' END AS gold_reason,
       CASE WHEN angry THEN 'angry_sentiment' ELSE 'standard' END AS edge_case_tag
FROM f LEFT JOIN taxonomy x ON x.intent = f.gold_intent
