-- Ordered strong-trigger rules on the stripped text; blank text gets the general intent.
WITH c AS (
  SELECT case_id, regexp_replace(min(customer_text), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM eval_cases GROUP BY case_id
),
r AS (
  SELECT priority, label,
         replace(replace(replace(pattern, '\b(', '(?:^|[^\p{L}\p{N}_])('), ')\b', ')(?:[^\p{L}\p{N}_]|$)'), '\d', '\p{Nd}') AS p
  FROM intent_rules WHERE ruleset = 'strong_trigger'
),
hit AS (
  SELECT c.case_id, arg_min(r.label, r.priority) AS label
  FROM c JOIN r ON regexp_matches(c.t, r.p, 'i') GROUP BY c.case_id
),
tax AS (SELECT list(intent ORDER BY intent) AS intents FROM taxonomy)
SELECT c.case_id,
       CASE WHEN c.t = '' THEN 'general_feedback' ELSE h.label END AS intent,
       CASE WHEN c.t = '' THEN 0.10 WHEN h.label IS NOT NULL THEN 0.85 END::DOUBLE AS confidence,
       CASE WHEN c.t = '' THEN 'empty_input' WHEN h.label IS NOT NULL THEN 'strong_trigger' ELSE 'no_trigger' END AS method,
       CASE WHEN c.t = '' THEN map_from_entries(list_transform(tax.intents, lambda i: {'k': i, 'v': 1.0 / len(tax.intents)}))
            WHEN h.label IS NOT NULL THEN map_from_entries(list_transform(tax.intents, lambda i: {'k': i, 'v': (CASE WHEN i = h.label THEN 0.85 ELSE 0.05 END)::DOUBLE}))
       END AS prob_map
FROM c LEFT JOIN hit h USING (case_id), tax
