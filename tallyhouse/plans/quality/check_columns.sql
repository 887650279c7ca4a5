-- uses: candidate_faults
SELECT table_name, source_id, unnest(missing) AS column_name, 'not_null' AS rule_name FROM candidate_faults
UNION ALL
SELECT table_name, source_id, unnest(overlong), 'too_long' FROM candidate_faults
