"""Independent DuckDB SQL reference queries for the tournament jobs, used to verify the Spark results."""

MATCH_SCORES = """
SELECT match_id, left_player, right_player, count(*) AS rounds,
       count(*) FILTER ((left_move BETWEEN 0 AND 2 AND right_move BETWEEN 0 AND 2) IS NOT TRUE) AS void_rounds,
       count(*) FILTER (left_move || ':' || right_move IN ('0:2', '1:0', '2:1'))
     - count(*) FILTER (left_move || ':' || right_move IN ('2:0', '0:1', '1:2')) AS left_score,
       -left_score AS right_score
FROM (SELECT DISTINCT * FROM game_rounds) GROUP BY 1, 2, 3
"""

TOURNAMENT_STANDINGS = f"""
SELECT *, row_number() OVER (ORDER BY wins DESC, player)::INT AS place
FROM (
    SELECT player, count(*) FILTER (left_score > 0) AS wins, count(*) FILTER (left_score < 0) AS losses,
           count(*) FILTER (left_score = 0) AS draws
    FROM (SELECT left_player AS player FROM game_rounds UNION SELECT right_player FROM game_rounds)
    LEFT JOIN ({MATCH_SCORES}) ON left_player = player GROUP BY 1
)
"""

HEAD_TO_HEAD = f"""
SELECT left_player, right_player, count(*) FILTER (left_score > 0) AS wins, count(*) FILTER (left_score < 0) AS losses,
       count(*) FILTER (left_score = 0) AS draws, sum(left_score)::BIGINT AS left_score
FROM ({MATCH_SCORES}) GROUP BY 1, 2
"""

PREVIOUS_MOVES = """
SELECT match_id, step, lag(left_move) OVER history AS previous_left, lag(right_move) OVER history AS previous_right,
       left_move = previous_left AS left_repeats, right_move = previous_right AS right_repeats
FROM (SELECT DISTINCT * FROM game_rounds) WINDOW history AS (PARTITION BY match_id ORDER BY step)
"""

RUNNING_MOVE_MODE = """
WITH tallies AS (
    SELECT match_id, step, move, count(*) FILTER (right_move = move) OVER earlier AS times,
           min(step) FILTER (right_move = move) OVER earlier AS since
    FROM (SELECT DISTINCT match_id, step, right_move, unnest([0, 1, 2]) AS move FROM game_rounds)
    WINDOW earlier AS (PARTITION BY match_id, move ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT match_id, step, first(move ORDER BY times DESC, since) FILTER (times > 0) AS mode_move, max(times) AS mode_count
FROM tallies GROUP BY 1, 2
"""
