"""Independent DuckDB reference queries for the visit jobs, used by the tests to verify the Spark results."""

IS_CONVERSION = """event_action IN (
    'chat established', 'mobile call', 'tap_on_phone_800', 'tap_on_phone_495', 'click_on_phone',
    'sub_submit_success', 'greenday_sub_submit_success', 'request_success', 'sub_car_request_submit_click',
    'sub_car_claim_submit_click', 'sub_callback_submit_click', 'greenday_sub_callback_submit_click',
    'sub_custom_question_submit_click', 'form_request_call_sent')"""

LABELLED_VISITS = f"""
SELECT s.*, EXISTS (FROM web_hits h WHERE h.session_id = s.session_id AND {IS_CONVERSION})::INT AS target
FROM web_sessions s
"""

SESSION_CONVERSION_LABELS = f"SELECT session_id, target FROM ({LABELLED_VISITS})"

CONVERSION_BY_CHANNEL = f"""
SELECT coalesce(utm_medium, 'NaN') AS utm_medium, count(*) AS visits, sum(target)::BIGINT AS converted,
       sum(target) / count(*) AS conversion_rate
FROM ({LABELLED_VISITS}) GROUP BY 1
"""

_DEVICES = """
SELECT session_id, visit_date, device_category, device_os, device_browser,
       CASE WHEN device_category = 'desktop' THEN 'desktop' ELSE device_brand END AS device_brand,
       CASE WHEN regexp_full_match(device_screen_resolution, '[0-9]{1,6}x[0-9]{1,6}')
            THEN split_part(device_screen_resolution, 'x', 1)::BIGINT
               * split_part(device_screen_resolution, 'x', 2)::BIGINT END AS screen_area
FROM web_sessions
"""

SESSION_OS_FILL = f"""
WITH devices AS ({_DEVICES}),
usual AS (
    SELECT device_brand, device_os AS usual_os FROM devices WHERE device_os IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY device_brand ORDER BY count(*) DESC, device_os) = 1
)
SELECT session_id, device_brand, coalesce(device_os, usual_os) AS device_os,
       devices.device_os IS NULL AND usual_os IS NOT NULL AS os_filled
FROM devices LEFT JOIN usual USING (device_brand)
"""

SESSION_DEVICE_GAPS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS present_rows, count(*) - count({column}) AS null_rows,
           round_even(10000 * null_rows / nullif(count(*), 0), 0) / 100 AS null_percent
    FROM ({SESSION_OS_FILL})""" for column in ("device_os", "device_brand"))

SESSION_SCREEN_RATIO = f"""
WITH devices AS ({_DEVICES}),
means AS (SELECT device_category, nullif(sum(screen_area), 0) / count(screen_area) AS mean FROM devices GROUP BY 1)
SELECT session_id, screen_area, coalesce(round_even(screen_area / mean * 100, 0) / 100, 1) AS screen_area_coeff
FROM devices LEFT JOIN means USING (device_category)
"""

SESSION_GEO_BUCKETS = """
SELECT session_id,
       CASE WHEN geo_country = 'Russia' THEN 'Russia'
            WHEN geo_country IN ('Armenia', 'Azerbaijan', 'Belarus', 'Kazakhstan', 'Kyrgyzstan', 'Moldova',
                                 'Tajikistan', 'Turkmenistan', 'Uzbekistan', 'Ukraine') THEN 'SNG'
            ELSE 'Other' END AS geo_country,
       CASE WHEN geo_city IN ('Moscow', 'Saint Petersburg') THEN geo_city
            WHEN geo_city IN ('Yekaterinburg', 'Krasnoyarsk', 'Kazan', 'Novosibirsk', 'Nizhny Novgorod', 'Ufa',
                              'Chelyabinsk', 'Tula', 'Voronez', 'Rostov-on-Don', 'Omsk', 'Perm', 'Samara',
                              'Volgograd') THEN 'Millonaries'
            ELSE 'Other' END AS geo_city
FROM web_sessions
"""

_COLLAPSED_DEVICES = ", ".join(
    f"""
    CASE WHEN {column} IN (SELECT {column} FROM counted WHERE {column} IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {top_n})
         THEN {column} ELSE 'Other' END AS {column}"""
    for column, top_n in (("device_os", 5), ("device_brand", 6), ("device_browser", 5))
)

SESSION_COLLAPSE_RARE = f"WITH counted AS (FROM web_sessions) SELECT session_id, {_COLLAPSED_DEVICES} FROM web_sessions"

SESSION_FROZEN_STATISTICS = f"""
WITH devices AS (
    SELECT *, coalesce(visit_date < date_trunc('month', max(visit_date) OVER ()), false) AS fitted FROM ({_DEVICES})
),
usual AS (
    SELECT device_brand, device_os AS usual_os FROM devices WHERE fitted AND device_os IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY device_brand ORDER BY count(*) DESC, device_os) = 1
),
filled AS (
    SELECT * REPLACE (coalesce(device_os, usual_os) AS device_os) FROM devices LEFT JOIN usual USING (device_brand)
),
counted AS (FROM filled WHERE fitted),
means AS (SELECT device_category, nullif(sum(screen_area), 0) / count(screen_area) AS mean FROM counted GROUP BY 1)
SELECT session_id, fitted, {_COLLAPSED_DEVICES},
       coalesce(round_even(screen_area / mean * 100, 0) / 100, 1) AS screen_area_coeff
FROM filled LEFT JOIN means USING (device_category)
"""

HIT_EVENT_CATALOG = """
SELECT event_category, event_action, count(*) AS hits FROM web_hits
WHERE event_category IS NOT NULL AND event_action IS NOT NULL GROUP BY 1, 2
"""

SESSION_COLUMN_PROFILE = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_sessions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
total AS (SELECT count(*) AS visits FROM web_sessions)
SELECT column_name, count(value) AS present_rows, (FROM total) - count(value) AS null_rows,
       round_even(10000 * ((FROM total) - count(value)) / nullif((FROM total), 0), 0) / 100 AS null_percent,
       count(DISTINCT value) AS distinct_values
FROM (DESCRIBE web_sessions) LEFT JOIN cells USING (column_name) GROUP BY 1
"""

SESSION_TOP_VALUES = """
WITH counts AS (
    SELECT column_name, coalesce(cell, 'NaN') AS value, count(*) AS visits
    FROM web_sessions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        utm_source, utm_medium, utm_campaign, utm_adcontent, utm_keyword, device_category, device_os, device_brand,
        device_model, device_browser, geo_country, geo_city))
    GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY visits DESC, value) AS place FROM counts)
SELECT column_name, CASE WHEN place <= 10 THEN value ELSE 'Other' END AS value_group,
       sum(visits)::BIGINT AS visits, count(*) AS unique_values
FROM ranked GROUP BY 1, 2
"""

VISIT_TIME_DISTRIBUTION = """
SELECT feature, slot::INT AS slot, count(*) AS visits
FROM (
    SELECT month(visit_date) AS visit_month, isodow(visit_date) AS visit_weekday,
           CASE WHEN regexp_full_match(visit_time, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND visit_time < '24'
                THEN left(visit_time, 2)::BIGINT END AS visit_hour
    FROM web_sessions
) UNPIVOT (slot FOR feature IN (visit_month, visit_weekday, visit_hour))
GROUP BY 1, 2
"""

SOURCES_PER_CHANNEL = """
SELECT utm_medium, sum(n)::BIGINT AS visits, count(*) AS sources,
       first(utm_source ORDER BY n DESC, utm_source) AS top_source, max(n) / sum(n) AS top_share
FROM (
    SELECT utm_medium, utm_source, count(*) AS n FROM web_sessions
    WHERE utm_medium IS NOT NULL AND utm_source IS NOT NULL GROUP BY 1, 2
)
GROUP BY 1
"""

TRAFFIC_TAG_TURNOVER = """
WITH cells AS (
    SELECT tag, date_trunc('month', visit_date)::DATE AS month_start, value
    FROM web_sessions
    UNPIVOT INCLUDE NULLS (value FOR tag IN (utm_source, utm_medium, utm_campaign, utm_adcontent, utm_keyword))
    WHERE visit_date IS NOT NULL
),
lives AS (SELECT tag, value, min(month_start) AS born, max(month_start) AS gone FROM cells GROUP BY 1, 2)
SELECT tag, month_start, count(*) AS visits, count(value) AS tagged_visits, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) FILTER (born = month_start) AS new_values,
       count(DISTINCT value) FILTER (gone = month_start) AS last_seen_values,
       count(*) FILTER (born = month_start) AS new_visits, new_visits / nullif(tagged_visits, 0) AS new_share
FROM cells LEFT JOIN lives USING (tag, value) GROUP BY 1, 2
"""
