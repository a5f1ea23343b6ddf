-- The outcome of each declared check.
SELECT model, test, column_name, severity,
       if(test IN ('unique', 'accepted_values'), count(row_count), coalesce(sum(row_count), 0))::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM ${declared_checks} LEFT JOIN ${schema_test_failures} USING (model, test, column_name)
GROUP BY model, test, column_name, severity
