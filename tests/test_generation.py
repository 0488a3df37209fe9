import time
from collections import Counter

from carpulse.operators.synthetic import generate_readings
from carpulse.plans import generation
from carpulse.schemas import CARS, READING
from carpulse.session import scratch_dir
from carpulse.sources.messages import decode_json
from carpulse.sources.topics import FileTransport, read_topic_batch
from tests.helpers import bag

CARS_ROWS = [("1", "d", "1", "1"), ("1", "d", "1", "1"), ("1", "d", "1", "1"), ("2", "e", "2", "2"), (None, "f", "3", "3")]


def test_generated_readings_properties(spark):
    cars = spark.createDataFrame(CARS_ROWS, CARS)
    rows = generate_readings(cars, "2026-03-02 23:59:58", ticks=4, seed=5, copies_per_chunk=2).collect()
    assert len(rows) == len(CARS_ROWS) * 4
    assert len({r.event_id for r in rows}) == len(rows)
    assert Counter(r.car_id for r in rows) == Counter({"1": 12, "2": 4, None: 4})
    assert {r.event_time for r in rows} == {"2026-03-02 23:59:58", "2026-03-02 23:59:59", "2026-03-03 00:00:00", "2026-03-03 00:00:01"}
    assert all(0 <= r.speed <= 200 and 0 <= r.rpm <= 8000 and 1 <= r.gear <= 7 for r in rows)


def test_generation_does_not_depend_on_partitioning(spark, small):
    cars = spark.read.parquet(f"{small}/cars.parquet")
    a = generate_readings(cars, ticks=3, seed=1)
    b = generate_readings(cars.repartition(13), ticks=3, seed=1)
    assert bag(a.collect()) == bag(b.collect())
    assert a.count() == cars.count() * 3
    speeds = [r.speed for r in a.collect()]
    assert min(speeds) == 0 and max(speeds) == 200


def test_published_messages_decode_back(spark, small):
    published = generation.publish_readings(spark, small, ticks=2, seed=9)
    readings = generation.generate_readings(spark, small, ticks=2, seed=9)
    assert bag(decode_json(published, READING).collect()) == bag(readings.collect())


def test_consecutive_tick_ranges_continue_one_another(spark, small):
    cars = spark.read.parquet(f"{small}/cars.parquet")
    whole = generate_readings(cars, ticks=4, seed=2)
    parts = generate_readings(cars, ticks=2, seed=2).unionByName(generate_readings(cars, ticks=2, seed=2, first_tick=2))
    assert bag(parts.collect()) == bag(whole.collect())
