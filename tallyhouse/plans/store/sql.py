"""DuckDB SQL for the game-store reports and stored tables."""

_ACHIEVEMENTS = (
    "(SELECT game_id, title, unnest(achievement_ids) AS achievement_id FROM games)"
)


def _primary_key_audit_sql(table_name: str, relation: str, *key_columns: str) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS total_rows,
           count(*) FILTER (has_null) AS null_key_rows,
           count(*) FILTER (NOT has_null AND nth = 2) AS repeated_keys,
           count(*) FILTER (NOT has_null AND nth > 1) AS surplus_rows,
           null_key_rows + repeated_keys = 0 AS holds
    FROM (SELECT {has_null} AS has_null, row_number() OVER (PARTITION BY {", ".join(key_columns)}) AS nth
          FROM {relation})"""


PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    [
        _primary_key_audit_sql("players", "players", "player_id"),
        _primary_key_audit_sql("games", "games", "game_id"),
        _primary_key_audit_sql("game_reviews", "game_reviews", "review_id"),
        _primary_key_audit_sql("achievements", _ACHIEVEMENTS, "achievement_id"),
        _primary_key_audit_sql(
            "game_purchases", "game_purchases", "player_id", "game_id"
        ),
        _primary_key_audit_sql(
            "achievement_history", "achievement_history", "player_id", "achievement_id"
        ),
    ]
)


def _foreign_key_audit_sql(child_table: str, column: str, parent_table: str) -> str:
    return f"""
    SELECT '{child_table}' AS child_table, '{column}' AS child_column, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count({column}) FILTER (NOT known) AS orphan_rows,
           count(DISTINCT {column}) FILTER (NOT known) AS orphan_keys, orphan_rows = 0 AS holds
    FROM (SELECT {column}, EXISTS (FROM {parent_table} p WHERE p.{column} = c.{column}) AS known
          FROM {child_table} c)"""


FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("game_purchases", "player_id", "players"),
        _foreign_key_audit_sql("game_purchases", "game_id", "games"),
        _foreign_key_audit_sql("game_reviews", "game_id", "games"),
        _foreign_key_audit_sql("achievement_history", "player_id", "players"),
        _foreign_key_audit_sql("achievement_history", "achievement_id", _ACHIEVEMENTS),
    ]
)

AVERAGE_AWARDS = """
SELECT title, count(*) AS review_count, avg(awards) AS avg_awards
FROM game_reviews JOIN games USING (game_id) WHERE title IS NOT NULL GROUP BY title
"""

LIBRARY = """
SELECT player_id, title AS game_title, genres
FROM game_purchases JOIN players USING (player_id) JOIN games USING (game_id)
"""

DETAILED_LIBRARY = """
SELECT transaction_id, player_id, country, created, game_id, title, developers, publishers, genres
FROM game_purchases JOIN players USING (player_id) JOIN games USING (game_id)
WHERE created IS NOT NULL AND title <> 'NULL'
"""

OWNED_VERSUS_PLAYED = f"""
WITH owned AS (SELECT player_id, game_id, count(*) AS bought FROM game_purchases GROUP BY ALL),
played AS (
    SELECT player_id, game_id, count(*) AS earned
    FROM achievement_history JOIN (SELECT DISTINCT * FROM {_ACHIEVEMENTS}) USING (achievement_id)
    GROUP BY ALL)
SELECT player_id, game_id, coalesce(bought, 0) AS purchase_rows,
       coalesce(earned, 0) AS achievement_rows,
       CASE WHEN earned IS NULL THEN 'owned_only' WHEN bought IS NULL THEN 'played_only'
            ELSE 'both' END AS status
FROM owned FULL JOIN played USING (player_id, game_id)
WHERE player_id IS NOT NULL AND game_id IS NOT NULL
"""

ACHIEVEMENTS_FOR_GAME = f"""
SELECT game_id, achievement_id FROM {_ACHIEVEMENTS} WHERE game_id = 12345
"""

FULL_HISTORY = "SELECT * FROM achievement_history"

_VALIDATED_HISTORY = f"""(
    SELECT h.*, list_filter([
        if(year(date_acquired) BETWEEN 2020 AND 2024, NULL, 'date_out_of_range'),
        if(player_id IS NULL OR player_id IN (SELECT player_id FROM players),
           NULL, 'unknown_player'),
        if(achievement_id IS NULL OR achievement_id IN (SELECT achievement_id FROM {_ACHIEVEMENTS}),
           NULL, 'unknown_achievement')], lambda rule: rule IS NOT NULL) AS broken_rules
    FROM achievement_history h)"""

ACCEPTED_HISTORY = f"""
SELECT * EXCLUDE (broken_rules), year(date_acquired)::INT AS acquired_year
FROM {_VALIDATED_HISTORY} WHERE len(broken_rules) = 0
"""

REJECTED_HISTORY = f"SELECT * FROM {_VALIDATED_HISTORY} WHERE len(broken_rules) > 0"

ACTIVITY_MART = f"""
WITH frequent AS (FROM game_purchases QUALIFY count(game_id) OVER (PARTITION BY player_id) > 3)
SELECT player_id, ifnull(country, 'Not specified') AS country, game_id, title AS game_title,
       achievement_id, date_acquired, review_id, review,
       ifnull(helpful, 0) AS helpful_reviews_count, ifnull(funny, 0) AS funny_reviews_count,
       ifnull(awards, 0) AS awards_reviews_count
FROM achievement_history JOIN {_ACHIEVEMENTS} USING (achievement_id)
JOIN frequent USING (player_id, game_id) JOIN players USING (player_id)
LEFT JOIN game_reviews USING (player_id, game_id)
WHERE date_acquired BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
"""

WIDENED_REVIEWS = """
SELECT * REPLACE (helpful::BIGINT AS helpful, funny::BIGINT AS funny, awards::BIGINT AS awards)
FROM game_reviews
"""
