WITH gaps AS (
    SELECT sistema_origem AS source_system,
        abs(year(dose_day) - year(birth_day) - (strftime(dose_day, '%m%d') < strftime(birth_day, '%m%d'))::INT - years) AS gap
    FROM parsed
)
SELECT source_system, count(*) AS record_count, count(*) - count(gap) AS unreadable,
    count(*) FILTER (gap = 0) AS matching, count(*) FILTER (gap = 1) AS off_by_one, count(*) FILTER (gap > 1) AS off_by_more
FROM gaps GROUP BY ALL
