"""Inputs shared by the batch queries: decoded topic captures, dimensions and
enriched readings, all read from one data root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from carpulse.functions.columns import expected_gear
from carpulse.operators.dimensions import Dimensions, load_dimensions
from carpulse.operators.enrichment import enrich
from carpulse.schemas import ENRICHED, READING
from carpulse.sources.messages import decode_json
from carpulse.sources.topics import capture

SENSOR_TABLE = "sensor_messages"
ENRICHED_TABLE = "enriched_messages"
ALERT_TABLE = "alert_messages"
TOPIC_TABLES = (SENSOR_TABLE, ENRICHED_TABLE, ALERT_TABLE)


def sensor_readings(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw sensor record decoded into the six reading fields."""
    return decode_json(capture(spark, root, SENSOR_TABLE), READING, keep=keep)


def enriched_records(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every enriched record decoded with the enriched schema."""
    return decode_json(capture(spark, root, ENRICHED_TABLE), ENRICHED, keep=keep)


def alert_records(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every alert record decoded with the enriched schema."""
    return decode_json(capture(spark, root, ALERT_TABLE), ENRICHED, keep=keep)


def decoded_topic(spark: SparkSession, root: str, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """A topic capture decoded with the schema its messages use."""
    schema = READING if table == SENSOR_TABLE else ENRICHED
    return decode_json(capture(spark, root, table), schema, keep=keep)


def dimensions(spark: SparkSession, root: str) -> Dimensions:
    return load_dimensions(spark, root)


def enriched_readings(
    spark: SparkSession,
    root: str,
    readings: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Decoded sensor readings enriched with the dimensions under ``root``.

    ``where`` filters readings before they are joined; it may use the reading
    columns and ``expected_gear``, so alert rules run before the shuffle and
    only candidate rows are moved.

    A car that sends a large share of all messages makes one shuffle partition
    of the join far larger than the rest.  In batch, adaptive execution splits
    such a partition at run time from the shuffle statistics (skew join), with
    no extra pass over the data.
    """
    r = sensor_readings(spark, root) if readings is None else readings
    if where is not None:
        r = r.withColumn("expected_gear", expected_gear("speed")).where(where).drop("expected_gear")
    dims = dimensions(spark, root)
    return enrich(r, dims.profile)


# DuckDB statements of the decoding above, over the captures registered as
# views under their table names.  The queries' own SQL statements build on
# them; the tests compare each query with its statement.
def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(o, {path}) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(o, {path}) END"
    if kind == "int":
        return f"CASE WHEN json_type(o, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, {path}) AS INTEGER) END"
    return f"CASE WHEN json_type(o, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(o, {path}) AS DOUBLE) END"


def decoded_sql(table: str, keep: Sequence[str] = ()) -> str:
    """A DuckDB statement decoding ``table``'s payloads like ``decode_json``."""
    schema = READING if table == SENSOR_TABLE else ENRICHED
    kinds = {"StringType()": "string", "IntegerType()": "int", "DoubleType()": "double"}
    fields = ", ".join(f"{_json_field(f.name, kinds[repr(f.dataType)])} AS {f.name}" for f in schema.fields)
    kept = "".join(f'"{c}", ' for c in keep)
    return f"""(
    SELECT {kept}{fields}
    FROM (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
          FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)
                               WHEN json_valid(replace(decode(value), '''', '"')) THEN replace(decode(value), '''', '"')
                          END AS j
                FROM {table}) AS texts) AS objects
)"""


EVENT_TS_SQL = r"""CASE WHEN regexp_matches(event_time, '^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$')
    THEN TRY_CAST(replace(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END"""

SUMMARY_MEASURES_SQL = """CAST(count(*) AS BIGINT) AS num_of_rows,
    CAST(sum(CASE WHEN lower(color_name) = 'black' THEN 1 ELSE 0 END) AS BIGINT) AS num_of_black,
    CAST(sum(CASE WHEN lower(color_name) = 'white' THEN 1 ELSE 0 END) AS BIGINT) AS num_of_white,
    CAST(sum(CASE WHEN lower(color_name) = 'silver' THEN 1 ELSE 0 END) AS BIGINT) AS num_of_silver,
    max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm"""

ENRICHED_READINGS_SQL = f"""(
    SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, c.driver_id,
           m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
           CAST(round(r.speed / 30) AS INTEGER) AS expected_gear
    FROM {decoded_sql(SENSOR_TABLE)} AS r
    JOIN cars AS c ON r.car_id = c.car_id
    JOIN car_models AS m ON c.model_id = m.model_id
    JOIN car_colors AS k ON c.color_id = k.color_id
)"""
