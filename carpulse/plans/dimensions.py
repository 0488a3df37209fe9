"""Batch queries that audit the dimension tables' keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carpulse.operators import audits
from carpulse.plans.inputs import dimensions


def car_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, repeats, conflicts and unknown references among the cars table's keys."""
    d = dimensions(spark, root)
    return audits.car_key_audit(d.cars, d.models, d.colors)


def dimension_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated keys in the model and color dimensions."""
    d = dimensions(spark, root)
    return audits.dimension_key_audit(d.models, d.colors)


# DuckDB statements of the audits above, over the dimension tables registered
# as views under their names; the tests compare each query with them.
DIMENSION_KEY_AUDIT_SQL = """
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS "rows"
FROM (SELECT 'car_models' AS table_name, model_id AS key_value FROM car_models
      UNION ALL SELECT 'car_colors', color_id FROM car_colors) AS k
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) >= 2
"""

CAR_KEY_AUDIT_SQL = """
WITH per_car AS (
    SELECT car_id, count(*) AS n, count(DISTINCT (driver_id, model_id, color_id)) AS variants
    FROM cars WHERE car_id IS NOT NULL GROUP BY car_id
)
SELECT 'null_car_id' AS "check", CAST(count(*) FILTER (WHERE car_id IS NULL) AS BIGINT) AS "count" FROM cars
UNION ALL SELECT 'null_driver_id', CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) FROM cars
UNION ALL SELECT 'null_model_id', CAST(count(*) FILTER (WHERE model_id IS NULL) AS BIGINT) FROM cars
UNION ALL SELECT 'null_color_id', CAST(count(*) FILTER (WHERE color_id IS NULL) AS BIGINT) FROM cars
UNION ALL SELECT 'repeated_car_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM per_car
UNION ALL SELECT 'conflicting_car_id', CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) FROM per_car
UNION ALL SELECT 'unknown_model_id', CAST(count(*) AS BIGINT) FROM cars
    WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM car_models WHERE model_id IS NOT NULL)
UNION ALL SELECT 'unknown_color_id', CAST(count(*) AS BIGINT) FROM cars
    WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT color_id FROM car_colors WHERE color_id IS NOT NULL)
"""
