"""DuckDB SQL for the taxi summary."""

PAYMENT_SUMMARY = """
SELECT payment_type, count(*) AS runs_count, avg(fare) AS avg_fare, avg(tips) AS avg_tips,
       sum(trip_total) AS sum_trip_total
FROM taxi_trips GROUP BY payment_type
"""
