-- A full rebuild of the property dimension over the merged ledger, compared with the one before.
WITH merged AS ${ledger_merge},
earlier AS ${dim_property},
later AS (WITH sale_ledger AS (FROM merged) FROM ${dim_property})
SELECT later.*,
       CASE WHEN earlier.property_id IS NULL THEN 'inserted'
            WHEN later IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM later LEFT JOIN earlier ON later.property_id = earlier.property_id
