-- (system, golden case) pairs without any checkpointed prediction, numbered in chunks of 10.
WITH s AS (SELECT DISTINCT case_id FROM eval_cases WHERE split = 'golden'),
want AS (SELECT sy.system, s.case_id FROM s, (VALUES ('agent'), ('simple'), ('trivial')) sy(system)),
pend AS (
  SELECT * FROM want w
  WHERE NOT EXISTS (SELECT 1 FROM system_predictions p WHERE p.system = w.system AND p.case_id = w.case_id)
)
SELECT system, case_id, ((row_number() OVER (PARTITION BY system ORDER BY case_id) - 1) // 10)::INTEGER AS chunk_no FROM pend
