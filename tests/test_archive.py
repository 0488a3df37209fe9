"""The archive of readings, incidents, the fleet's status and the recovery of dropped readings, step by step."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carpulse.operators.archive import load_archive, read_archive, read_set_aside
from carpulse.operators.incidents import alert_incidents
from carpulse.plans import sensors, upkeep
from carpulse.schemas import SENSOR_TOPIC
from carpulse.session import scratch_dir
from carpulse.sources.tables import load, table_path
from carpulse.sources.topics import FileTransport, capture, read_topic
from carpulse.streaming import fleet, replay
from tests.helpers import bag

DRAIN = {"availableNow": True}


def both(spark, path):
    return bag(read_archive(spark, path).collect()), bag(read_set_aside(spark, path).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_is_the_same_however_it_is_loaded(spark, data_dir, folder):
    records, path = capture(spark, f"{data_dir}/{folder}", "sensor_messages"), scratch_dir(spark, "archive")
    load_archive(records, f"{path}/once")
    want = both(spark, f"{path}/once")
    assert want[0] and want[1]
    assert set(spark.read.parquet(f"{path}/once/set_aside").select("reason").distinct().toPandas()["reason"]) <= {"undecodable", "no event id", "no event time"}
    load_archive(records, f"{path}/once")
    assert both(spark, f"{path}/once") == want
    cuts = [F.lit(c).cast("timestamp") for c in ("2000-01-01", "2026-03-03 07:00:00", "2026-03-05", "2100-01-01")]
    for start, end in zip(cuts, cuts[1:], strict=False):
        part = records.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        load_archive(part, f"{path}/steps")
        load_archive(part, f"{path}/steps")
    assert both(spark, f"{path}/steps") == want


def test_archive_completes_a_load_that_broke_off(spark, small):
    records, path = capture(spark, small, "sensor_messages"), scratch_dir(spark, "archive")
    load_archive(records, f"{path}/whole")
    # What a break may leave: some days written, nothing set aside yet.
    read_archive(spark, f"{path}/whole").where("event_date < '2026-03-05'").write.partitionBy("event_date").parquet(f"{path}/broken/readings")
    load_archive(records, f"{path}/broken")
    assert both(spark, f"{path}/broken") == both(spark, f"{path}/whole")


def incidents_plainly(alerts, gap):
    out = []
    for car in {a[0] for a in alerts if a[0] and a[1]}:
        runs = []
        for a in sorted((a for a in alerts if a[0] == car and a[1]), key=lambda a: a[1]):
            if runs and a[1] - runs[-1][-1][1] <= gap:
                runs[-1].append(a)
            else:
                runs.append([a])
        for own in runs:
            top = [max((a[i] for a in own if a[i] is not None), default=None) for i in (3, 4)]
            out.append((car, own[0][1], own[-1][1], len({a[2] for a in own} - {None}), *top))
    return sorted(out, key=str)


def test_incidents(spark):
    rng, start, minute = random.Random(4), dt.datetime(1969, 12, 31, 12), dt.timedelta(minutes=1)
    exact = [("edge", start + 15 * minute * i, f"e{i % 3}", i, None) for i in range(5)]
    apart = [("apart", start + (15 * minute + dt.timedelta(microseconds=1)) * i, None, None, 7) for i in range(4)]
    hot = [("hot", start + minute * rng.uniform(0, 6000), f"h{rng.randrange(900)}", rng.randrange(200), rng.randrange(8000)) for _ in range(1500)]
    alerts = exact + apart + hot + [("none", None, "x", 1, 1), (None, start, "x", 1, 1), hot[0]]
    rows = spark.createDataFrame(alerts, "car_id string, event_ts timestamp, event_id string, speed int, rpm int").repartition(5)
    got = sorted((tuple(r) for r in alert_incidents(rows).select(
        "car_id", "incident_start", "incident_end", "alerts", "maximum_speed", "maximum_rpm").collect()), key=str)
    assert got == incidents_plainly(alerts, 15 * minute)
    assert sum(r[0] == "edge" for r in got) == 1 and sum(r[0] == "apart" for r in got) == 4


def test_fleet_status_follows_event_time(spark, small):
    """The order of arrival, the cut into batches and a restart change nothing."""
    want = bag(fleet.fleet_status(spark, small).collect())
    session, run = replay.state_session(spark), scratch_dir(spark, "fleet")
    topics, records = FileTransport(f"{run}/topics"), capture(spark, small, "sensor_messages")
    for part in range(3):
        records.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(topics.path(SENSOR_TOPIC))
        fleet.run_fleet_status(read_topic(session, topics, SENSOR_TOPIC, max_per_trigger=1), f"{run}/checkpoint", DRAIN).awaitTermination()
    assert bag(fleet.read_fleet_status(session, f"{run}/checkpoint", load(spark, small, "cars")).collect()) == want


def test_fleet_without_readings(spark, small):
    root = scratch_dir(spark, "silent")
    load(spark, small, "cars").write.parquet(table_path(root, "cars"))
    capture(spark, small, "sensor_messages").limit(0).write.parquet(table_path(root, "sensor_messages"))
    rows = fleet.fleet_status(spark, root).collect()
    assert rows and all(r["last_seen"] is None and r["silent_seconds"] is None for r in rows)


def test_nothing_to_recover_without_a_change(spark, small):
    root = scratch_dir(spark, "unchanged")
    capture(spark, small, "sensor_messages").write.parquet(table_path(root, "sensor_messages"))
    for name in ("cars", "car_models", "car_colors"):
        for suffix in ("", "_rebuilt"):
            load(spark, small, name).write.parquet(table_path(root, name + suffix))
    assert replay.recover_dropped_readings(spark, root).count() == 0


def test_grid_holds_the_live_limits(spark, small):
    rows = {(r["speed_limit"], r["rpm_limit"]): (r["alerts_all"], r["alerts_any"]) for r in sensors.alert_threshold_grid(spark, small).collect()}
    assert len(rows) == 357
    assert rows[120, 6000] == (sensors.alerts_all(spark, small).count(), sensors.alerts_any(spark, small).count())
    for (speed, rpm), counts in rows.items():
        for above in ((speed + 10, rpm), (speed, rpm + 500)):
            assert above not in rows or all(a <= b for a, b in zip(rows[above], counts, strict=True))


def test_forgetting_drivers_again_changes_nothing(spark, small):
    once = upkeep.forget_departed_drivers(spark, small)
    gone = upkeep.departed_drivers(load(spark, small, "cars"), load(spark, small, "cars_rebuilt"))
    assert once.join(gone, "driver_id", "left_semi").count() == 0
    total = sum(capture(spark, small, t).count() for t in ("enriched_messages", "alert_messages"))
    assert once.count() == total
