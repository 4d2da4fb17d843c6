"""Independent DuckDB SQL reference queries for the learner log jobs, used by tests to verify the Spark results."""

_ANSWERS = """
SELECT l.*, q.test_part FROM learner_log l LEFT JOIN questions q ON q.question_id = l.content_id
WHERE l.content_type_id = 0
"""

_LECTURE_VIEWS = """
SELECT l.*, c.test_part FROM learner_log l LEFT JOIN lectures c ON c.lecture_id = l.content_id
WHERE l.content_type_id = 1
"""

LEARNER_LOG_ENRICH = f"""
SELECT l.* REPLACE (
           CASE WHEN NOT isnan(prior_question_elapsed_time) THEN prior_question_elapsed_time
           END AS prior_question_elapsed_time),
       CASE WHEN l.content_type_id = 0 THEN q.test_part ELSE -1 END AS parts,
       CASE WHEN l.content_type_id = 0
            THEN EXISTS (FROM ({_LECTURE_VIEWS}) v WHERE v.user_id = l.user_id AND v.test_part = q.test_part)::INT
            ELSE -1 END AS watched_lecture
FROM learner_log l LEFT JOIN questions q ON q.question_id = l.content_id
"""

LEARNER_LOOKUP_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS content_kind, count(*) AS log_rows, count(test_part) AS matched_rows,
           count(DISTINCT content_id) FILTER (test_part IS NULL) AS unknown_ids, count(*) = count(test_part) AS complete
    FROM ({subquery})"""
    for kind, subquery in (("question", _ANSWERS), ("lecture", _LECTURE_VIEWS))
)

CORRECTNESS_BY_PART = f"""
SELECT test_part, count(*) AS answers, count(*) FILTER (answered_correctly = 1) AS correct,
       round_even(100 * correct / answers, 0) / 100 AS correct_rate
FROM ({_ANSWERS}) WHERE test_part IS NOT NULL GROUP BY 1
"""

CORRECTNESS_CORRELATIONS = f"WITH enriched AS ({LEARNER_LOG_ENRICH})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS pairs, nullif(corr({name}, answered_correctly), 'NaN') AS correlation
    FROM enriched WHERE content_type_id = 0 AND isfinite({name}::DOUBLE)"""
    for name in ("parts", "prior_question_elapsed_time", "watched_lecture")
)

LEARNER_LECTURE_PARTS = f"""
SELECT user_id, list_sort(list_distinct(list(test_part))) AS watched_parts
FROM (SELECT DISTINCT user_id FROM learner_log) LEFT JOIN ({_LECTURE_VIEWS}) USING (user_id) GROUP BY 1
"""

LEARNER_HISTOGRAMS = f"""
WITH answers AS ({_ANSWERS}),
points AS (
    SELECT 'correct' AS series, 10 AS k, answered_correctly::DOUBLE AS value FROM answers
    UNION ALL SELECT 'correct_' || test_part, 10, answered_correctly FROM answers WHERE test_part IS NOT NULL
    UNION ALL SELECT 'parts', 14, test_part FROM answers WHERE test_part IS NOT NULL
),
spans AS (
    SELECT series, k, min(value) - (min(value) = max(value))::INT / 2 AS lo,
           max(value) + (min(value) = max(value))::INT / 2 AS hi
    FROM points GROUP BY 1, 2
),
counts AS (
    SELECT series, least(floor(k * (value - lo) / (hi - lo)), k - 1)::INT AS bin, count(*) AS n
    FROM points JOIN spans USING (series, k) GROUP BY 1, 2
)
SELECT series, bin, lo + bin * (hi - lo) / k AS bin_low, lo + (bin + 1) * (hi - lo) / k AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(k))::INT AS bin FROM spans) LEFT JOIN counts USING (series, bin)
"""

PRIOR_LECTURE_EFFECT = f"""
SELECT test_part, watched_before, count(*) AS answers, count(DISTINCT user_id) AS learners,
       count(*) FILTER (answered_correctly = 1) AS correct, correct / answers AS correct_rate
FROM (
    SELECT a.*, EXISTS (
        FROM ({_LECTURE_VIEWS}) v
        WHERE v.user_id = a.user_id AND v.test_part = a.test_part AND v.timestamp_ms < a.timestamp_ms
    ) AS watched_before
    FROM ({_ANSWERS}) a WHERE a.test_part IS NOT NULL
)
GROUP BY 1, 2
"""
