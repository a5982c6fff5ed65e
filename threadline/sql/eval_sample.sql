-- All golden evaluation cases (one row per case_id).
SELECT DISTINCT ON (case_id) case_id, customer_text, gold_intent, gold_decision, rubric_checklist
FROM eval_cases WHERE split = 'golden' ORDER BY case_id
