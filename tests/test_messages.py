import json

import pytest

from carpulse.schemas import ENRICHED, READING
from carpulse.sources.messages import conform, decode_json, encode_json
from tests.helpers import ENRICHED_FIELDS, READING_FIELDS, bag, decode

PAYLOADS = [
    ('{"car_id":"1000001","speed":130}', "1000001", 130),
    ('{"car_id":"1000001","speed":130,"fuel":9}', "1000001", 130),
    ('{"car_id":1000001,"speed":130}', "1000001", 130),
    ('{"car_id":"1000001","speed":"130"}', "1000001", None),
    ('{"car_id":"1000001","speed":130.0}', "1000001", None),
    ('{"car_id":"1000001","speed":3000000000}', "1000001", None),
    ('{"car_id":"1000001","SPEED":130}', "1000001", None),
    ('[{"car_id":"1000001"}]', None, None),
    ("{oops", None, None),
    (None, None, None),
    ("", None, None),
    ('{"car_id": "1000001", "speed": 13', None, None),
    ("{'car_id': ' 1000001', 'speed': -1}", " 1000001", -1),
    ('{"car_id": "1000001", "speed": 255, "diag": "' + "x" * 4000 + '"}', "1000001", 255),
]


def test_decode_message_rules(spark):
    df = spark.createDataFrame([(p if p is None else p.encode(),) for p, _, _ in PAYLOADS], "value binary")
    got = [(r.car_id, r.speed) for r in decode_json(df, READING).collect()]
    assert got == [(c, s) for _, c, s in PAYLOADS]


def test_decode_keeps_every_row(spark, medium):
    raw = spark.read.parquet(f"{medium}/sensor_messages.parquet")
    assert decode_json(raw, READING).count() == raw.count()


@pytest.mark.parametrize("table,schema,fields", [
    ("sensor_messages", READING, READING_FIELDS),
    ("enriched_messages", ENRICHED, ENRICHED_FIELDS),
    ("alert_messages", ENRICHED, ENRICHED_FIELDS),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_reference_decoder(spark, data_dir, folder, table, schema, fields):
    raw = spark.read.parquet(f"{data_dir}/{folder}/{table}.parquet")
    rows = decode_json(raw, schema, keep=["value"]).collect()
    for r in rows:
        assert tuple(r[n] for n in schema.names) == decode(r["value"], fields), r["value"]


def test_expected_gear_decodes_as_double(spark):
    df = spark.createDataFrame([(b'{"expected_gear":4}',), (b'{"expected_gear":4.0}',), (b'{"expected_gear":"4"}',)], "value binary")
    assert [r.expected_gear for r in decode_json(df, ENRICHED).collect()] == [4.0, 4.0, None]


def test_encode_round_trip(spark, medium):
    decoded = decode_json(spark.read.parquet(f"{medium}/enriched_messages.parquet"), ENRICHED)
    encoded = encode_json(decoded)
    again = decode_json(encoded, ENRICHED)
    assert bag(again.collect()) == bag(decoded.collect())


def test_encode_omits_nulls_and_keeps_types(spark):
    df = spark.createDataFrame([("e1", None, "7", 10, None, 2, 4.0, None, "Kia", "Rio", "Weiß")], ENRICHED)
    value = encode_json(df).first().value
    assert json.loads(value) == {"event_id": "e1", "car_id": "7", "speed": 10, "gear": 2, "expected_gear": 4.0,
                                 "brand_name": "Kia", "model_name": "Rio", "color_name": "Weiß"}
    assert '"expected_gear":4.0' in value
    empty = spark.createDataFrame([tuple([None] * 11)], ENRICHED)
    assert encode_json(empty).first().value == "{}"


def test_conform_keeps_reading_columns_uncast(spark, medium):
    decoded = decode_json(spark.read.parquet(f"{medium}/enriched_messages.parquet"), ENRICHED)
    out = conform(decoded, READING)
    assert out.columns == READING.names
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in READING.fields]
    assert out.count() == decoded.count()
