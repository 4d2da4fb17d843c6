"""The model jobs with a fixed result, stated independently in DuckDB SQL for the tests to compare with."""

from tablemill.plans.sessions.sql import LABELLED_VISITS

_FOLDS = f"SELECT *, ntile(2) OVER (PARTITION BY target ORDER BY session_id)::INT AS fold FROM ({LABELLED_VISITS})"

SESSION_STRATIFIED_FOLDS = f"""
SELECT session_id, target, fold,
       CASE WHEN target = 1 THEN sum(1 - target) OVER own_fold / sum(target) OVER own_fold ELSE 1 END AS weight
FROM ({_FOLDS}) WINDOW own_fold AS (PARTITION BY fold)
"""

SESSION_CATEGORY_ENCODING = f"""
WITH visits AS ({_FOLDS})
SELECT feature, coalesce(cell, 'NaN') AS category, count(*) FILTER (fold = 1) AS train_rows,
       count(*) FILTER (fold = 1 AND target = 1) AS train_positives,
       (train_positives + 50 * (SELECT avg(target) FROM visits WHERE fold = 1)) / (train_rows + 50) AS encoded
FROM visits UNPIVOT INCLUDE NULLS (cell FOR feature IN (
    utm_medium, utm_source, utm_campaign, utm_adcontent, device_os, device_brand, device_browser, geo_country, geo_city
))
GROUP BY 1, 2
"""
