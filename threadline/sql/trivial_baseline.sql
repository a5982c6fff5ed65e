-- Majority intent, fixed reply, always escalate, one row per evaluation case.
SELECT DISTINCT case_id, 'software_bug' AS intent, 0.20::DOUBLE AS confidence,
       'Thanks for reaching out, an agent will follow up.' AS draft_reply, 0.05::DOUBLE AS groundedness,
       'escalate' AS decision, 'always_escalate' AS rule_triggered
FROM eval_cases
