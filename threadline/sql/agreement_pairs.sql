-- Human rating versus offline rubric score of the same reference reply.
WITH h AS (
  SELECT DISTINCT ON (case_id, rater_id) * FROM human_scores
  WHERE human_judge_scores.overall_score IS NOT NULL AND reference_reply IS NOT NULL
),
scored AS (
  SELECT *, lower(coalesce(reference_reply, '')) AS r,
         len(list_filter(coalesce(rubric_checklist, []::VARCHAR[]), lambda it: len(list_filter(regexp_extract_all(lower(coalesce(it, '')), '[\p{L}\p{N}_]+'), lambda w: length(w) > 3 AND contains(lower(coalesce(reference_reply, '')), w))) > 0))
           / greatest(1, len(coalesce(rubric_checklist, []::VARCHAR[]))) AS ratio,
         len(list_filter(string_split(coalesce(reference_reply, ''), ' '), lambda w: w <> '')) AS n_words
  FROM h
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
),
ap AS (
  SELECT case_id, rater_id, human_judge_scores.overall_score::DOUBLE AS human_score,
         round((c + t + m + a) / 4.0, 2)::DOUBLE AS judge_score, human_judge_scores.human_notes AS human_notes
  FROM rub
),
ag AS (
  SELECT *, round(abs(human_score - judge_score), 2) AS difference,
         round_even(human_score, 0)::INTEGER AS human_bin, round_even(judge_score, 0)::INTEGER AS judge_bin
  FROM ap
)
SELECT case_id, rater_id, human_score, judge_score, difference, human_bin, judge_bin FROM ag
