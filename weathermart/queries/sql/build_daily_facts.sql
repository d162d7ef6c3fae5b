SELECT *
FROM {{_all_facts}}
ANTI JOIN fact_archive USING (city, date)
