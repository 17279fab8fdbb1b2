"""DuckDB SQL for the property market reports."""

# Spark rounds a double by its decimal representation, so these queries cast to DECIMAL to match.
_AVG_PRICE = "round(avg(last_price / nullif(total_area, 0))::DECIMAL(38, 11))::DOUBLE"

TRIMMED_LISTINGS = """
WITH limits AS (
    SELECT quantile_disc(total_area, 0.99) AS max_area, quantile_disc(rooms, 0.99) AS max_rooms,
           quantile_disc(balcony, 0.99) AS max_balcony,
           quantile_disc(ceiling_height, 0.99) AS max_ceiling,
           quantile_disc(ceiling_height, 0.01) AS min_ceiling
    FROM flat_listings)
SELECT l.* FROM flat_listings l JOIN limits ON total_area < max_area
WHERE (rooms >= max_rooms OR balcony >= max_balcony
       OR ceiling_height >= max_ceiling OR ceiling_height <= min_ceiling) IS NOT TRUE
"""

LISTING_ACTIVITY = f"""
WITH closed AS (
    SELECT *, if(city = 'Санкт-Петербург', 'capital', 'province') AS region,
           CASE WHEN days_exposition <= 30 THEN 'up_to_1_month'
                WHEN days_exposition <= 90 THEN 'up_to_3_months'
                WHEN days_exposition <= 180 THEN 'up_to_6_months' ELSE 'longer' END AS category
    FROM ({TRIMMED_LISTINGS})
    WHERE settlement_type = 'город' AND city_id IS NOT NULL AND days_exposition IS NOT NULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS in_region,
           count(rooms) OVER (PARTITION BY region, category, rooms) AS same_rooms,
           count(balcony) OVER (PARTITION BY region, category, balcony) AS same_balcony
    FROM closed)
SELECT region, category, count(*) AS count_adv,
       round((100.0 * count(*) / max(in_region))::DECIMAL(38, 11), 2)::DOUBLE AS percent_in_region,
       {_AVG_PRICE} AS avg_price_per_area,
       round(avg(total_area)::DECIMAL(38, 11))::DOUBLE AS avg_area,
       first(rooms ORDER BY same_rooms DESC, rooms) AS mode_rooms,
       round(avg(rooms)::DECIMAL(38, 11), 2)::DOUBLE AS avg_rooms,
       first(balcony ORDER BY same_balcony DESC, balcony) AS mode_balcony,
       round(avg(balcony)::DECIMAL(38, 11), 2)::DOUBLE AS avg_balcony,
       round(avg(ceiling_height)::DECIMAL(38, 11), 2)::DOUBLE AS avg_ceiling
FROM counted GROUP BY region, category
"""


def _monthly_stats_sql(date_column: str) -> str:
    return f"""
    SELECT month({date_column})::INT AS month, count(*) AS listings, {_AVG_PRICE} AS price,
           round(avg(total_area)::DECIMAL(38, 11), 2)::DOUBLE AS area,
           (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS place
    FROM in_period WHERE {date_column} IS NOT NULL GROUP BY 1"""


LISTING_SEASONALITY = f"""
WITH in_period AS (
    SELECT *, first_day_exposition + to_seconds(days_exposition * 86400) AS sold_at
    FROM ({TRIMMED_LISTINGS})
    WHERE first_day_exposition BETWEEN DATE '2014-12-01' AND DATE '2019-04-30')
SELECT month, p.listings AS count_exposition, p.place AS rank_count_exposition,
       p.price AS avg_price_per_area, p.area AS avg_area,
       s.listings AS count_sold, s.place AS rank_count_sold,
       s.price AS sold_avg_price_per_area, s.area AS sold_avg_area
FROM ({_monthly_stats_sql("first_day_exposition")}) p JOIN ({_monthly_stats_sql("sold_at")}) s USING (month)
"""

TOP_TOWNS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS position, city,
       count(*) AS total_count,
       round((count(days_exposition) / count(*))::DECIMAL(38, 11), 2)::DOUBLE
           AS share_sold_in_total,
       {_AVG_PRICE} AS avg_price_per_area,
       round(avg(total_area)::DECIMAL(38, 11))::DOUBLE AS avg_area,
       quantile_disc(days_exposition, 0.5) AS median_days
FROM ({TRIMMED_LISTINGS}) WHERE city <> 'Санкт-Петербург'
GROUP BY city QUALIFY position <= 15
"""
