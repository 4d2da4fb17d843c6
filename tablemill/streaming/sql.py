"""DuckDB reference queries for the tests, giving each stream's expected output after all input is processed."""

from tablemill.plans.games.sql import MATCH_SCORES
from tablemill.plans.resumes.sql import RESUME_FEATURES
from tablemill.plans.sessions.sql import IS_CONVERSION

STREAM_CONVERSION_LABELS = f"""
SELECT session_id, count(*) AS hits, (count(*) FILTER ({IS_CONVERSION}) > 0)::INT AS target,
       min(hit_ts) FILTER ({IS_CONVERSION}) AS converted_at
FROM web_hits WHERE session_id IS NOT NULL GROUP BY 1
"""

STREAM_LEARNER_PROGRESS = """
SELECT user_id, coalesce(q.test_part, c.test_part) AS test_part, count(question_id) AS answers,
       count(question_id) FILTER (answered_correctly = 1) AS correct, (count(lecture_id) > 0)::INT AS watched_lecture
FROM learner_log
LEFT JOIN (SELECT *, 0 AS kind FROM questions) q ON content_type_id = q.kind AND content_id = question_id
LEFT JOIN (SELECT *, 1 AS kind FROM lectures) c ON content_type_id = c.kind AND content_id = lecture_id
WHERE coalesce(question_id, lecture_id) IS NOT NULL GROUP BY 1, 2
"""

STREAM_RESUME_INTAKE = RESUME_FEATURES

STREAM_STANDINGS = f"""
WITH matches AS ({MATCH_SCORES})
SELECT player, count(*) FILTER (score > 0) AS wins, count(*) FILTER (score < 0) AS losses,
       count(*) FILTER (score = 0) AS draws
FROM (SELECT left_player, left_score FROM matches UNION ALL SELECT right_player, right_score FROM matches)
    seats(player, score)
GROUP BY 1
"""
