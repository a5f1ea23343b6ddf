WITH final AS (
    SELECT year(contract_date)::INT AS year, count(*) AS sales, median(sale_price::DOUBLE) AS median_price
    FROM ${stage_sales}
    WHERE contract_date IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY 1
), known AS (
    SELECT * FROM sale_ledger
    WHERE year(processed_datetime) <= year(contract_date)
    QUALIFY row_number() OVER (
        PARTITION BY property_id, section_no, street_no, locality, contract_date, settlement_date
        ORDER BY processed_datetime DESC, sale_price NULLS FIRST
    ) = 1
), early AS (
    SELECT year(contract_date) AS year, count(sale_price) AS sales, median(sale_price::DOUBLE) AS median_price
    FROM known
    GROUP BY 1
)
SELECT final.year, coalesce(early.sales, 0) AS year_end_sales, early.median_price AS year_end_median,
       final.sales AS final_sales, final.median_price AS final_median, year_end_sales / final_sales AS known_share,
       CASE WHEN year_end_median > 0 THEN 100 * (final_median - year_end_median) / year_end_median END AS revision_pct
FROM final LEFT JOIN early ON early.year = final.year
