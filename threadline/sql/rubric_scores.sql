-- Offline keyword rubric of each system's latest reply on golden cases.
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
scored AS (
  SELECT *, lower(coalesce(draft_reply, '')) AS r,
         len(list_filter(coalesce(rubric_checklist, []::VARCHAR[]), lambda it: len(list_filter(regexp_extract_all(lower(coalesce(it, '')), '[\p{L}\p{N}_]+'), lambda w: length(w) > 3 AND contains(lower(coalesce(draft_reply, '')), w))) > 0))
           / greatest(1, len(coalesce(rubric_checklist, []::VARCHAR[]))) AS ratio,
         len(list_filter(string_split(coalesce(draft_reply, ''), ' '), lambda w: w <> '')) AS n_words
  FROM pairs
),
dims AS (
  SELECT *, (contains(r, 'please send us a direct message') OR contains(r, 'dm us for assistance')) AND ratio = 0 AS deflect,
         CASE WHEN ratio >= 0.5 THEN 5 WHEN contains(r, 'settings') OR contains(r, 'version') OR contains(r, 'nimbus.example') THEN 4 ELSE 3 END AS c0,
         CASE WHEN contains(r, 'happy to help') OR contains(r, 'we''d be glad') OR contains(r, 'here for you') THEN 5 ELSE 4 END AS t0,
         CASE WHEN ratio >= 0.5 THEN 5 WHEN n_words > 10 THEN 4 ELSE 3 END AS m0,
         CASE WHEN contains(r, 'http') OR contains(r, 'settings >') THEN 5 ELSE 3 END AS a0
  FROM scored
),
rub AS (
  SELECT *, CASE WHEN deflect THEN 2 ELSE c0 END AS c, CASE WHEN deflect THEN 4 ELSE t0 END AS t,
         CASE WHEN deflect THEN 1 ELSE m0 END AS m, CASE WHEN deflect THEN 2 ELSE a0 END AS a
  FROM dims
)
SELECT system, case_id, c::INTEGER AS correctness_groundedness, t::INTEGER AS tone_brand_fit, m::INTEGER AS completeness,
       a::INTEGER AS actionability, round((c + t + m + a) / 4.0, 2)::DOUBLE AS overall_score
FROM rub
