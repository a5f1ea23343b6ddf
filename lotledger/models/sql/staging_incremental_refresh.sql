-- A full rebuild of the staged sales over the merged ledger.
WITH merged AS ${ledger_merge}
SELECT * FROM (WITH sale_ledger AS (FROM merged) FROM ${stage_sales})
