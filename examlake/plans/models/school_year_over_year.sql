WITH school_years AS (
    SELECT co_escola, file_year, count(*) AS pupils, avg(overall) AS mean,
           var_samp(overall) / count(*) AS squared_error
    FROM complete GROUP BY ALL HAVING count(*) >= 10
)
SELECT co_escola, old.pupils AS candidates_2021, new.pupils AS candidates_2022,
       old.mean AS mean_2021, new.mean AS mean_2022, new.mean - old.mean AS mean_change,
       sqrt(old.squared_error + new.squared_error) AS change_error
FROM school_years AS old JOIN school_years AS new USING (co_escola)
WHERE old.file_year = 2021 AND new.file_year = 2022
