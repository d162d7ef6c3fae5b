-- The fact archive, with null for numbers that are not finite.
SELECT * REPLACE (
    if(isfinite(avg_temp_c), avg_temp_c, NULL) AS avg_temp_c,
    if(isfinite(total_precip_mm), total_precip_mm, NULL) AS total_precip_mm,
    if(isfinite(category_avg_rating), category_avg_rating, NULL) AS category_avg_rating,
    if(isfinite(install_index), install_index, NULL) AS install_index)
FROM fact_archive
