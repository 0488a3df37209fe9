"""Fixed schemas of the dimension tables and of the JSON messages on each topic.

JSON is never inferred: every decoder is given one of these schemas, so a
malformed or mistyped field becomes null instead of changing the schema.
"""

from pyspark.sql import types as T

CAR_MODELS = T.StructType([
    T.StructField("model_id", T.StringType(), True),
    T.StructField("car_brand", T.StringType(), True),
    T.StructField("car_model", T.StringType(), True),
])

CAR_COLORS = T.StructType([
    T.StructField("color_id", T.StringType(), True),
    T.StructField("color_name", T.StringType(), True),
])

CARS = T.StructType([
    T.StructField("car_id", T.StringType(), True),
    T.StructField("driver_id", T.StringType(), True),
    T.StructField("model_id", T.StringType(), True),
    T.StructField("color_id", T.StringType(), True),
])

# One raw sensor reading, as published on the raw sensor topic.
READING = T.StructType([
    T.StructField("event_id", T.StringType(), True),
    T.StructField("event_time", T.StringType(), True),
    T.StructField("car_id", T.StringType(), True),
    T.StructField("speed", T.IntegerType(), True),
    T.StructField("rpm", T.IntegerType(), True),
    T.StructField("gear", T.IntegerType(), True),
])

# An enriched reading as enrichment writes it: expected_gear last, as an integer.
ENRICHED_OUT = T.StructType(READING.fields + [
    T.StructField("driver_id", T.StringType(), True),
    T.StructField("brand_name", T.StringType(), True),
    T.StructField("model_name", T.StringType(), True),
    T.StructField("color_name", T.StringType(), True),
    T.StructField("expected_gear", T.IntegerType(), True),
])

# An enriched reading or alert as downstream stages read it: expected_gear
# seventh and a double, so that both "4" and "4.0" on the wire decode.
ENRICHED = T.StructType(READING.fields + [
    T.StructField("expected_gear", T.DoubleType(), True),
    T.StructField("driver_id", T.StringType(), True),
    T.StructField("brand_name", T.StringType(), True),
    T.StructField("model_name", T.StringType(), True),
    T.StructField("color_name", T.StringType(), True),
])

# A record as a message-broker stream source yields it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Topic names of the three stages.
SENSOR_TOPIC = "sensors-sample"
ENRICHED_TOPIC = "samples-enriched"
ALERT_TOPIC = "alert-data"
