"""DuckDB SQL equivalents of the game-economy reports."""


def _round_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds ``expr`` as a decimal, half away from zero, like Spark's ``round``."""
    return f"round(({expr})::DECIMAL(28, 11), {scale})::DOUBLE"


PAYER_SHARE = f"""
SELECT if(grouping(race) = 1, 'all', 'race') AS scope, race, count(*) AS players,
       sum(payer)::BIGINT AS payers, {_round_sql("sum(payer) / count(*)", 3)} AS payer_share
FROM players GROUP BY ROLLUP (race) HAVING grouping(race) = 1 OR race IS NOT NULL
"""

AMOUNT_STATS = f"""
SELECT count(*) AS count_amount, sum(amount) AS sum_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, {_round_sql("avg(amount)", 2)} AS avg_amount,
       quantile_disc(amount, 0.5) AS median_amount,
       {_round_sql("stddev_samp(amount)", 2)} AS st_dev_amount,
       count(*) FILTER (amount = 0) AS count_zero_amount,
       {_round_sql("avg((amount = 0)::INT)", 6)} AS share_zero
FROM game_purchases WHERE amount IS NOT NULL
"""

ITEM_POPULARITY = """
WITH sales AS (
    SELECT *, count(*) OVER () AS all_sales, count(DISTINCT player_id) OVER () AS all_buyers
    FROM game_purchases WHERE amount <> 0)
SELECT game_id, title, count(*) AS sale_count, count(DISTINCT player_id) AS buyer_count,
       sale_count / max(all_sales) AS share_of_sales,
       buyer_count / nullif(max(all_buyers), 0) AS share_of_buyers
FROM sales JOIN games USING (game_id) GROUP BY game_id, title
"""

RACE_ACTIVITY = f"""
WITH races AS (
    SELECT race, count(DISTINCT player_id) AS players,
           nullif(count(DISTINCT player_id) FILTER (amount <> 0), 0) AS buyers,
           nullif(count(DISTINCT player_id) FILTER (amount <> 0 AND payer = 1), 0) AS payers,
           nullif(count(*) FILTER (amount <> 0), 0) AS purchases, sum(amount) AS spent
    FROM players LEFT JOIN game_purchases USING (player_id) WHERE race IS NOT NULL GROUP BY race)
SELECT race, players, buyers, {_round_sql("buyers / players", 3)} AS buyer_share,
       {_round_sql("payers / buyers", 3)} AS payer_share_of_buyers,
       {_round_sql("purchases / buyers", 2)} AS purchases_per_buyer,
       {_round_sql("spent / purchases", 2)} AS amount_per_purchase,
       {_round_sql("spent / buyers", 2)} AS amount_per_buyer
FROM races
"""

PLAYER_ACTIVITY = """
SELECT player_id, race, payer, count(*) FILTER (amount <> 0) AS purchases,
       count(DISTINCT game_id) FILTER (amount <> 0) AS items,
       round(coalesce(sum(amount), 0)::DECIMAL(38, 6), 2)::DOUBLE AS total_amount,
       count(*) FILTER (amount = 0) AS zero_purchases
FROM players LEFT JOIN game_purchases USING (player_id) GROUP BY player_id, race, payer
"""
