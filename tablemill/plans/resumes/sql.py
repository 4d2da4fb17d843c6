"""Independent DuckDB SQL reference queries for the resume jobs, used by tests to verify the Spark results."""

RESUME_PERSON_FIELDS = """
WITH pieces AS (
    SELECT *, string_split(experience_raw, ' ')[1:7] AS words,
           words[list_max([i FOR i IN range(2, 8) IF words[i] IN ('год', 'года', 'лет')]) - 1] AS years,
           words[list_max([i FOR i IN range(2, 8) IF words[i] IN ('месяц', 'месяца', 'месяцев')]) - 1] AS months,
           regexp_extract(string_split(gender_age_raw, ' ,')[2], '^ *([0-9]+)', 1) AS age_digits
    FROM resumes
)
SELECT resume_id,
       CASE array_to_string(string_split(education_raw, ' ')[1:2], ' ')
            WHEN 'Высшее образование' THEN 'высшее' WHEN 'Неоконченное высшее' THEN 'неоконченное высшее'
            WHEN 'Среднее специальное' THEN 'среднее специальное' WHEN 'Среднее образование' THEN 'среднее'
       END AS education,
       CASE string_split(gender_age_raw, ' ,')[1] WHEN 'Мужчина' THEN 'М' WHEN 'Женщина' THEN 'Ж' END AS gender,
       CASE WHEN length(age_digits) BETWEEN 1 AND 4 THEN age_digits::INT END AS age,
       CASE WHEN experience_raw <> 'Не указано'
            THEN 12 * CASE WHEN regexp_full_match(years, '[0-9]{1,4}') THEN years::INT ELSE 0 END
               + CASE WHEN regexp_full_match(months, '[0-9]{1,4}') THEN months::INT ELSE 0 END
       END AS experience_months
FROM pieces
"""

RESUME_LOCATION_FIELDS = """
SELECT resume_id,
       CASE WHEN word IN ('Москва', 'Санкт-Петербург') THEN word
            WHEN word IN ('Новосибирск', 'Екатеринбург', 'Казань', 'Челябинск', 'Омск', 'Самара', 'Ростов-на-Дону',
                          'Уфа', 'Красноярск', 'Пермь', 'Воронеж', 'Волгоград') THEN 'город миллионник'
            ELSE 'другие' END AS city,
       NOT regexp_matches(place, 'не готова? к переезду') AS relocation,
       contains(place, 'командировка') AND NOT regexp_matches(place, 'не готова? к командировкам') AS travel
FROM (SELECT *, coalesce(location_raw, '') AS place, regexp_extract(place, '[^[:space:]]+') AS word FROM resumes)
"""

RESUME_SALARY_RUB = r"""
WITH pieces AS (
    SELECT resume_id, string_split(salary_raw, ' ')[1] AS digits,
           replace(string_split(salary_raw, ' ')[2], '.', '') AS unit, string_split(updated_raw, ' ')[1] AS written
    FROM resumes
),
parsed AS (
    SELECT resume_id, CASE WHEN regexp_full_match(digits, '[0-9]+(\.[0-9]+)?') THEN digits::DOUBLE END AS amount,
           CASE WHEN unit IN ('USD', 'EUR', 'KZT', 'KGS', 'AZN') THEN unit
                WHEN unit = 'руб' THEN 'RUB' WHEN unit = 'грн' THEN 'UAH'
                WHEN unit = 'белруб' THEN 'BYN' WHEN unit = 'сум' THEN 'UZS' END AS currency,
           CASE WHEN regexp_full_match(written, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND written NOT LIKE '%0000'
                THEN try_strptime(written, '%d.%m.%Y')::DATE END AS updated_date
    FROM pieces
),
rates AS (
    SELECT DISTINCT currency, rate_date, proportion, CASE WHEN NOT isnan(close_price) THEN close_price END AS price
    FROM exchange_rates
)
SELECT p.*,
       CASE WHEN p.currency IS NOT NULL
            THEN coalesce(price, 1) * amount / nullif(coalesce(proportion, 1), 0) END AS salary_rub,
       coalesce(p.currency <> 'RUB', false) AND price IS NULL AS rate_missing
FROM parsed p LEFT JOIN rates r ON r.currency = p.currency AND r.rate_date = strftime(p.updated_date, '%d/%m/%Y')
"""

_PARSED_RESUMES = f"""
SELECT resume_id, education, gender, age, experience_months, city, relocation, travel,
       list_contains(kinds, 'полная занятость')::INT AS emp_full,
       list_contains(kinds, 'частичная занятость')::INT AS emp_partial,
       list_contains(kinds, 'проектная работа')::INT AS emp_project,
       list_contains(kinds, 'волонтерство')::INT AS emp_volunteer,
       list_contains(kinds, 'стажировка')::INT AS emp_intern,
       list_contains(shifts, 'полный день')::INT AS sched_full_day,
       list_contains(shifts, 'сменный график')::INT AS sched_shifts,
       list_contains(shifts, 'гибкий график')::INT AS sched_flexible,
       list_contains(shifts, 'удаленная работа')::INT AS sched_remote,
       list_contains(shifts, 'вахтовый метод')::INT AS sched_rotation,
       updated_date, salary_rub,
       CASE WHEN last_employer NOT IN ('', 'NA', 'NaN', 'null') THEN last_employer END AS last_employer,
       CASE WHEN last_position NOT IN ('', 'NA', 'NaN', 'null') THEN last_position END AS last_position
FROM (
    SELECT *, string_split(coalesce(employment, ''), ', ') AS kinds,
           string_split(coalesce(schedule, ''), ', ') AS shifts
    FROM resumes
)
JOIN ({RESUME_PERSON_FIELDS}) USING (resume_id)
JOIN ({RESUME_LOCATION_FIELDS}) USING (resume_id)
JOIN ({RESUME_SALARY_RUB}) USING (resume_id)
"""

RESUME_FEATURES = f"SELECT min(resume_id) AS resume_id, * EXCLUDE (resume_id) FROM ({_PARSED_RESUMES}) GROUP BY ALL"

RESUME_CLEAN_SET = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(experience_months, median(experience_months::DOUBLE) OVER ()) AS experience_months)
    FROM ({RESUME_FEATURES}) WHERE last_employer IS NOT NULL AND last_position IS NOT NULL
),
plausible AS (
    SELECT *, ln(nullif(age, 0)) AS log_age FROM filled
    WHERE (salary_rub NOT BETWEEN 1000 AND 1000000 OR experience_months > 12 * age OR age = 0) IS NOT TRUE
)
SELECT * EXCLUDE (log_age) FROM plausible
QUALIFY min(age) OVER () = max(age) OVER ()
     OR ((log_age - avg(log_age) OVER ()) / stddev_samp(log_age) OVER () NOT BETWEEN -3 AND 4) IS NOT TRUE
"""

RESUME_FEATURE_GAPS = f"""
WITH features AS ({RESUME_FEATURES}),
counts AS (FROM (SELECT count(COLUMNS(*)) FROM features) UNPIVOT (present_rows FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       present_rows, (SELECT count(*) FROM features) - present_rows AS null_rows
FROM counts JOIN (DESCRIBE {RESUME_FEATURES}) USING (column_name)
"""

RESUME_RAW_PROFILE = """
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM resumes UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (resume_id)))) GROUP BY 1, 2
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS present_rows,
       ((SELECT count(*) FROM resumes) - coalesce(sum(n), 0))::BIGINT AS null_rows, count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_rows
FROM (DESCRIBE resumes) LEFT JOIN counts USING (column_name) WHERE column_name <> 'resume_id' GROUP BY 1
"""

RESUME_TOKEN_VOCABULARY = """
SELECT column_name, token, (row_number() OVER (PARTITION BY column_name ORDER BY token) - 1)::INT AS token_index,
       count(DISTINCT resume_id) AS resume_count
FROM (
    SELECT resume_id, column_name, unnest(string_split(value, ', ')) AS token
    FROM resumes UNPIVOT (value FOR column_name IN (employment, schedule))
)
WHERE token <> '' GROUP BY 1, 2
"""

RESUME_MULTI_HOT = f"""
WITH vocabulary AS ({RESUME_TOKEN_VOCABULARY})
SELECT resume_id,
       [list_contains(string_split(coalesce(employment, ''), ', '), kind)::INT FOR kind IN kinds] AS employment_flags,
       [list_contains(string_split(coalesce(schedule, ''), ', '), shift)::INT FOR shift IN shifts] AS schedule_flags
FROM (
    SELECT *,
           (SELECT coalesce(list(token ORDER BY token), []) FROM vocabulary WHERE column_name = 'employment') AS kinds,
           (SELECT coalesce(list(token ORDER BY token), []) FROM vocabulary WHERE column_name = 'schedule') AS shifts
    FROM resumes
)
"""

RESUME_DUPLICATES = """
SELECT resume_id, min(resume_id) OVER same AS kept_id, count(*) OVER same AS copies FROM resumes
WINDOW same AS (PARTITION BY education_raw, gender_age_raw, experience_raw, location_raw, employment, schedule,
                             salary_raw, updated_raw, last_employer, last_position)
QUALIFY resume_id <> kept_id
"""

SALARY_OUTLIERS = f"""
SELECT resume_id, salary_rub, CASE WHEN salary_rub > 1000000 THEN 'high' ELSE 'low' END AS side, rate_missing
FROM ({RESUME_SALARY_RUB}) WHERE salary_rub > 1000000 OR salary_rub < 1000
"""

EXPERIENCE_ANOMALIES = f"""
SELECT resume_id, age, experience_months / 12 AS experience_years, experience_months > 12 * age AS to_remove
FROM ({RESUME_PERSON_FIELDS}) WHERE experience_months >= 12 * age
"""

EXPERIENCE_BY_AGE = f"""
SELECT age, experience_months / 12 AS experience_years, count(*) AS resume_count,
       experience_months >= 12 * age AS anomalous
FROM ({RESUME_PERSON_FIELDS}) WHERE age IS NOT NULL AND experience_months IS NOT NULL GROUP BY age, experience_months
"""

AGE_LOG_OUTLIERS = f"""
WITH ages AS (
    SELECT resume_id, age, ln(age) - avg(ln(age)) OVER () AS gap FROM ({RESUME_PERSON_FIELDS}) WHERE age > 0
    QUALIFY min(age) OVER () < max(age) OVER ()
)
SELECT resume_id, age, gap / stddev_samp(gap) OVER () AS z_score, CASE WHEN gap < 0 THEN 'low' ELSE 'high' END AS side,
       avg(gap ** 3) OVER () / (avg(gap ** 2) OVER ()) ** 1.5 AS log_skewness
FROM ages QUALIFY z_score < -3 OR z_score > 4
"""

_MEASURES = f"""
FROM (SELECT age::DOUBLE AS age, experience_months::DOUBLE AS experience_months, salary_rub FROM ({_PARSED_RESUMES}))
UNPIVOT (value FOR measure IN (age, experience_months, salary_rub))
"""

RESUME_NUMERIC_SUMMARY = f"""
SELECT measure, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       first(value ORDER BY repeats DESC, value) AS mode_value, count(*) FILTER (value > 1000000) AS above_million
FROM (VALUES ('age'), ('experience_months'), ('salary_rub')) measures(measure)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY measure, value) AS repeats FROM ({_MEASURES})) USING (measure)
GROUP BY 1
"""

RESUME_HISTOGRAMS = f"""
WITH measures AS ({_MEASURES}),
spans AS (
    SELECT measure, min(value) - (min(value) = max(value))::INT / 2 AS lo,
           max(value) + (min(value) = max(value))::INT / 2 AS hi
    FROM measures GROUP BY 1
),
counts AS (
    SELECT measure, least(floor(10 * (value - lo) / (hi - lo)), 9)::INT AS bin, count(*) AS n
    FROM measures JOIN spans USING (measure) GROUP BY 1, 2
)
SELECT measure, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM spans) LEFT JOIN counts USING (measure, bin)
"""

RESUME_BOX_PLOTS = f"""
SELECT measure, q1, median_value, q3, min(value) FILTER (inside) AS low_whisker,
       max(value) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS fliers
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER same AS q1, median(value) OVER same AS median_value,
           quantile_cont(value, 0.75) OVER same AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ({_MEASURES}) WINDOW same AS (PARTITION BY measure)
)
GROUP BY 1, 2, 3, 4
"""

LOG_AGE_HISTOGRAM = f"""
WITH ages AS (
    SELECT ln(age) AS value, (min(age) OVER () = max(age) OVER ())::INT / 2 AS margin,
           min(ln(age)) OVER () - margin AS lo, max(ln(age)) OVER () + margin AS hi
    FROM ({RESUME_PERSON_FIELDS}) WHERE age > 0
),
counts AS (SELECT least(floor(30 * (value - lo) / (hi - lo)), 29)::INT AS bin, count(*) AS n FROM ages GROUP BY 1)
SELECT bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM ages)) LEFT JOIN counts USING (bin)
"""

SALARY_BY_EDUCATION = f"""
SELECT education, count(*) AS resume_count, median(salary_rub) AS median_salary
FROM ({_PARSED_RESUMES}) WHERE education IS NOT NULL AND salary_rub < 1000000 GROUP BY 1
"""

SALARY_BY_MOBILITY = f"""
SELECT relocation, travel, count(*) AS resume_count, median(salary_rub) AS median_salary
FROM ({_PARSED_RESUMES}) WHERE salary_rub IS NOT NULL GROUP BY 1, 2
"""

SALARY_BOX_BY_CITY = f"""
SELECT city, count(*) AS resume_count, min(salary_rub) AS min_salary, quantile_cont(salary_rub, 0.25) AS q1,
       median(salary_rub) AS median_salary, quantile_cont(salary_rub, 0.75) AS q3, max(salary_rub) AS max_salary
FROM ({_PARSED_RESUMES}) WHERE salary_rub < 1000000 GROUP BY 1
"""

SALARY_AGE_EDUCATION_PIVOT = f"""
SELECT age, median(salary_rub) FILTER (education = 'высшее') AS higher,
       median(salary_rub) FILTER (education = 'неоконченное высшее') AS incomplete_higher,
       median(salary_rub) FILTER (education = 'среднее специальное') AS vocational,
       median(salary_rub) FILTER (education = 'среднее') AS secondary
FROM ({_PARSED_RESUMES}) WHERE age IS NOT NULL AND education IS NOT NULL AND salary_rub IS NOT NULL GROUP BY 1
"""
