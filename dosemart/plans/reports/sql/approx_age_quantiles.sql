SELECT date_trunc('month', dose_day)::DATE AS month_start, vacina_categoria_codigo AS category_id, count(*) AS record_count,
    list(years ORDER BY years)[(count(*) + 9) // 10] AS age_p10,
    list(years ORDER BY years)[(count(*) + 1) // 2] AS age_p50,
    list(years ORDER BY years)[(9 * count(*) + 9) // 10] AS age_p90
FROM staged WHERE dose_day IS NOT NULL AND years IS NOT NULL GROUP BY 1, 2
