-- Dev and golden counts per gold intent with expected routing, plus a total row (gold_intent NULL).
WITH d AS (SELECT DISTINCT case_id, split, gold_intent FROM eval_cases),
per AS (
  SELECT gold_intent, count(*) FILTER (WHERE split = 'dev')::BIGINT AS dev_cases,
         count(*) FILTER (WHERE split = 'golden')::BIGINT AS golden_cases
  FROM d GROUP BY gold_intent
)
SELECT per.gold_intent, dev_cases, golden_cases, x.default_routing AS expected_routing
FROM per LEFT JOIN taxonomy x ON x.intent = per.gold_intent
UNION ALL
SELECT NULL, coalesce(sum(dev_cases), 0)::BIGINT, coalesce(sum(golden_cases), 0)::BIGINT, NULL FROM per
