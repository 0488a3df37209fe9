"""Every batch query checked against a brute-force Python version of it, on the
small data set and on the copy with nulls, repeated rows and repeated keys."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from carpulse.plans import alerts, enriched, sensors, topics
from tests.helpers import (
    ENRICHED_FIELDS,
    READING_FIELDS,
    bag,
    decode,
    expected_gear,
    keep_all,
    keep_any,
    norm,
    parse_time,
    rule_values,
    summary,
)

R = [n for n, _ in READING_FIELDS]
E = [n for n, _ in ENRICHED_FIELDS]
ENRICHED_OUT = R + ["driver_id", "brand_name", "model_name", "color_name", "expected_gear"]
_CACHE = {}


def table(root, name):
    key = (root, name)
    if key not in _CACHE:
        rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
        _CACHE[key] = [{k: norm(v) for k, v in r.items()} for r in rows]
    return _CACHE[key]


def decoded(root, name):
    fields = READING_FIELDS if name == "sensor_messages" else ENRICHED_FIELDS
    names = [n for n, _ in fields]
    return [dict(zip(names, decode(r["value"], fields)), **{k: r[k] for k in ("topic", "partition", "offset", "timestamp")})
            for r in table(root, name)]


def index(rows, key):
    out = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            out[r[key]].append(r)
    return out


def enrich_py(root, readings=None):
    cars = index(table(root, "cars"), "car_id")
    models = index(table(root, "car_models"), "model_id")
    colors = index(table(root, "car_colors"), "color_id")
    out = []
    for r in readings if readings is not None else decoded(root, "sensor_messages"):
        for c in cars.get(r["car_id"], []) if r["car_id"] is not None else []:
            for m in models.get(c["model_id"], []):
                for k in colors.get(c["color_id"], []):
                    out.append({**{n: r[n] for n in R}, "driver_id": c["driver_id"], "brand_name": m["car_brand"],
                                "model_name": m["car_model"], "color_name": k["color_name"],
                                "expected_gear": expected_gear(r["speed"])})
    return out


def rules(r):
    return rule_values(r["speed"], r["rpm"], r["gear"], r["expected_gear"])


def tuples(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def maxv(rows, k):
    vals = [r[k] for r in rows if r[k] is not None]
    return max(vals) if vals else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_decoding_queries(spark, root):
    assert bag(sensors.decode_sensor_messages(spark, root).collect()) == tuples(decoded(root, "sensor_messages"), R)
    assert bag(enriched.decode_enriched_messages(spark, root).collect()) == tuples(decoded(root, "enriched_messages"), E)
    assert bag(alerts.decode_alert_messages(spark, root).collect()) == tuples(decoded(root, "alert_messages"), E)
    assert bag(enriched.conform_readings(spark, root).collect()) == tuples(decoded(root, "enriched_messages"), R)


def test_reading_level_queries(spark, root):
    d = decoded(root, "sensor_messages")
    assert bag(sensors.expected_gear(spark, root).collect()) == Counter((r["event_id"], r["speed"], expected_gear(r["speed"])) for r in d)
    assert bag(sensors.event_time_parse(spark, root).collect()) == Counter((r["event_id"], r["event_time"], parse_time(r["event_time"])) for r in d)
    expect = []
    for cid, rows in index(d, "car_id").items():
        speeds = [r["speed"] for r in rows if r["speed"] is not None]
        expect.append((cid, len(rows), maxv(rows, "speed"), maxv(rows, "rpm"), maxv(rows, "gear"),
                       sum(speeds) / len(speeds) if speeds else None))
    assert bag(sensors.car_speed_profile(spark, root).collect()) == bag(expect)


def test_dedupe_readings(spark, root):
    first = {}
    for r in decoded(root, "sensor_messages"):
        if r["event_id"] is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["event_id"] not in first or k < first[r["event_id"]][0]:
            first[r["event_id"]] = (k, r)
    expect = Counter(tuple(r[c] for c in R + ["partition", "offset"]) for _, r in first.values())
    assert bag(sensors.dedupe_readings(spark, root).collect()) == expect


def test_enrichment_and_alert_queries(spark, root):
    e = enrich_py(root)
    assert bag(sensors.enrich_readings(spark, root).collect()) == tuples(e, ENRICHED_OUT)
    all_rows = [r for r in e if keep_all(rules(r))]
    any_rows = [r for r in e if keep_any(rules(r))]
    assert bag(sensors.alerts_all(spark, root).collect()) == tuples(all_rows, ENRICHED_OUT)
    assert bag(sensors.alerts_any(spark, root).collect()) == tuples(any_rows, ENRICHED_OUT)
    assert tuple(sensors.alert_summary(spark, root).first()) == summary(all_rows)
    assert tuple(sensors.alert_summary_any(spark, root).first()) == summary(any_rows)
    assert bag(sensors.alert_rule_breakdown(spark, root).collect()) == Counter(
        {k + (v,): 1 for k, v in Counter(rules(r) for r in e).items()})
    n = len(e)
    share = sensors.alert_share(spark, root).first()
    assert tuple(share)[:3] == (n, len(all_rows), len(any_rows))
    assert share.share_all == (pytest.approx(len(all_rows) / n) if n else None)


def test_join_queries(spark, root):
    d = decoded(root, "sensor_messages")
    cars = index(table(root, "cars"), "car_id")
    jc = [{**{n: r[n] for n in R}, "driver_id": c["driver_id"], "model_id": c["model_id"], "color_id": c["color_id"]}
          for r in d if r["car_id"] is not None for c in cars.get(r["car_id"], [])]
    cols = R + ["driver_id", "model_id", "color_id"]
    assert bag(sensors.join_cars(spark, root).collect()) == tuples(jc, cols)
    models = index(table(root, "car_models"), "model_id")
    jm = [{**r, "car_brand": m["car_brand"], "car_model": m["car_model"]} for r in jc for m in models.get(r["model_id"], [])]
    assert bag(sensors.join_models(spark, root).collect()) == tuples(jm, cols + ["car_brand", "car_model"])
    colors = index(table(root, "car_colors"), "color_id")
    jk = [{**r, "color_name": k["color_name"]} for r in jc for k in colors.get(r["color_id"], [])]
    assert bag(sensors.join_colors(spark, root).collect()) == tuples(jk, cols + ["color_name"])


def test_enrich_from_time(spark, root):
    d = decoded(root, "sensor_messages")
    times = sorted(r["timestamp"] for r in d)
    t = times[len(times) // 2].replace(microsecond=0)
    later = [r for r in d if r["timestamp"] >= t]
    got = sensors.enrich_from_time(spark, root, t.strftime("%Y-%m-%d %H:%M:%S"))
    assert bag(got.collect()) == tuples(enrich_py(root, later), ENRICHED_OUT)


def test_model_level_queries(spark, root):
    e = enrich_py(root)
    groups = defaultdict(list)
    for r in e:
        groups[(r["brand_name"], r["model_name"])].append(r)
    expect = []
    for k, rows in groups.items():
        cmp = [r for r in rows if r["gear"] is not None and r["expected_gear"] is not None]
        mis = sum(1 for r in cmp if r["gear"] != r["expected_gear"])
        expect.append(k + (len(rows), len(cmp), mis, mis / len(cmp) if cmp else None))
    assert bag(sensors.gear_mismatch_by_model(spark, root).collect()) == bag(expect)
    for q in sensors.approx_speed_quantiles_by_model(spark, root).collect():
        speeds = sorted(r["speed"] for r in groups[(q.brand_name, q.model_name)] if r["speed"] is not None)
        n = len(speeds)
        assert q.readings == n
        for p, v in ((0.5, q.speed_p50), (0.9, q.speed_p90), (0.99, q.speed_p99)):
            ranks = [i + 1 for i, s in enumerate(speeds) if s == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_drops_and_fanout(spark, root):
    d = decoded(root, "sensor_messages")
    e = enrich_py(root)
    cars = index(table(root, "cars"), "car_id")
    models = index(table(root, "car_models"), "model_id")
    enriched_per_car = Counter(r["car_id"] for r in e)
    reasons = Counter()
    for r in d:
        cid = r["car_id"]
        if cid is None:
            reasons["null_car_id"] += 1
        elif enriched_per_car[cid]:
            reasons["enriched"] += 1
        elif cid not in cars:
            reasons["unknown_car"] += 1
        elif not any(c["model_id"] in models for c in cars[cid]):
            reasons["unknown_model"] += 1
        else:
            reasons["unknown_color"] += 1
    got = {x.reason: x.records for x in sensors.enrichment_drops(spark, root).collect()}
    assert got == {k: reasons.get(k, 0) for k in ("enriched", "null_car_id", "unknown_car", "unknown_model", "unknown_color")}
    reads = Counter(r["car_id"] for r in d)
    expect = [(cid, len(rows), reads[cid], enriched_per_car[cid]) for cid, rows in cars.items() if len(rows) >= 2]
    assert bag(sensors.car_fanout(spark, root).collect()) == bag(expect)


def test_alert_group_queries(spark, root):
    a = decoded(root, "alert_messages")
    by_color = defaultdict(list)
    for r in a:
        by_color[None if r["color_name"] is None else r["color_name"].lower()].append(r)
    assert bag(alerts.alerts_by_color(spark, root).collect()) == bag(
        [(k, len(v), maxv(v, "speed"), maxv(v, "gear"), maxv(v, "rpm")) for k, v in by_color.items()])
    bm = defaultdict(list)
    for r in a:
        bm[(r["brand_name"], r["model_name"])].append(r)
    assert bag(alerts.alerts_by_brand_model(spark, root).collect()) == bag(
        [k + (len(v), len({r["car_id"] for r in v} - {None}), maxv(v, "speed")) for k, v in bm.items()])
    drv = index(a, "driver_id")
    assert bag(alerts.alerts_by_driver(spark, root).collect()) == bag(
        [(k, len(v), len({r["car_id"] for r in v} - {None}), maxv(v, "speed"), maxv(v, "rpm")) for k, v in drv.items()])
    cars = index(a, "car_id")
    expect = []
    for k, v in cars.items():
        ts = [parse_time(r["event_time"]) for r in v]
        ts = [t for t in ts if t is not None]
        expect.append((k, len(v), min(ts) if ts else None, max(ts) if ts else None, maxv(v, "speed"), maxv(v, "rpm")))
    assert bag(alerts.alerts_by_car(spark, root).collect()) == bag(expect)
    ranked = sorted(((-len(v), k.encode()) for k, v in cars.items()))[:10]
    top = [(i + 1, k.decode(), -n) for i, (n, k) in enumerate(ranked)]
    assert [tuple(r) for r in alerts.top_alerting_cars(spark, root).collect()] == top


def test_alert_audits_and_counts(spark, root):
    a = decoded(root, "alert_messages")
    colors = {r.color: r.alerts for r in alerts.alert_summary_colors(spark, root).collect()}
    assert colors == {c: sum(1 for r in a if r["color_name"] is not None and r["color_name"].lower() == c)
                      for c in ("black", "white", "silver")}
    cats = Counter()
    for r in a:
        rv = rule_values(r["speed"], r["rpm"], r["gear"], r["expected_gear"])
        if all(r[n] is None for n in E):
            cats["undecodable"] += 1
        elif keep_all(rv):
            cats["all_rules"] += 1
        elif keep_any(rv):
            cats["some_rules"] += 1
        elif all(x is False for x in rv):
            cats["no_rule"] += 1
        else:
            cats["undetermined"] += 1
    got = {x.category: x.records for x in alerts.alert_rule_audit(spark, root).collect()}
    assert got == {k: cats.get(k, 0) for k in ("undecodable", "all_rules", "some_rules", "no_rule", "undetermined")}
    days = defaultdict(set)
    for r in a:
        t = parse_time(r["event_time"])
        if t is not None and r["car_id"] is not None:
            days[t.date()].add(r["car_id"])
    approx = {x.event_date: x.alerting_cars for x in alerts.approx_alerting_cars(spark, root).collect()}
    assert approx.keys() == days.keys()
    for k, v in days.items():
        assert approx[k] == len(v) if len(v) < 100 else abs(approx[k] - len(v)) <= 0.05 * len(v)


def test_deduped_alert_summary(spark, root):
    first = {}
    keep = []
    for r in decoded(root, "alert_messages"):
        if r["event_id"] is None:
            keep.append(r)
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["event_id"] not in first or k < first[r["event_id"]][0]:
            first[r["event_id"]] = (k, r)
    rows = keep + [r for _, r in first.values()]
    assert tuple(alerts.deduped_alert_summary(spark, root).first()) == summary(rows)


def test_topic_monitoring_queries(spark, root):
    names = ("sensor_messages", "enriched_messages", "alert_messages")
    fails, lates = [], []
    for name in names:
        fields = READING_FIELDS if name == "sensor_messages" else ENRICHED_FIELDS
        d = decoded(root, name)
        raw = table(root, name)
        topic = raw[0]["topic"]
        usable = [r for r, x in zip(d, raw) if x["value"] is not None and any(r[n] is not None for n, _ in fields)]
        fails.append((topic, len(raw), sum(1 for x in raw if x["value"] is None),
                      sum(1 for r, x in zip(d, raw) if x["value"] is not None and all(r[n] is None for n, _ in fields)),
                      sum(1 for r in usable if r["car_id"] is None), sum(1 for r in usable if r["speed"] is None),
                      sum(1 for r in usable if parse_time(r["event_time"]) is None)))
        lags = []
        for r in d:
            t = parse_time(r["event_time"])
            if t is not None:
                delta = r["timestamp"] - t
                lags.append(delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
        lates.append((topic, len(lags), sum(1 for x in lags if x > 15 * 60 * 1_000_000),
                      (max(lags) // 1_000_000) if lags else None))
    assert bag(topics.decode_failures(spark, root).collect()) == bag(fails)
    assert bag(topics.late_arrivals(spark, root).collect()) == bag(lates)


def test_added_queries(spark, root):
    e = [r for r in enrich_py(root) if r["driver_id"] is not None]
    per = defaultdict(list)
    for r in e:
        per[r["driver_id"]].append(r)
    expect = [(k, len(v), sum(keep_all(rules(r)) for r in v), sum(keep_any(rules(r)) for r in v),
               sum(keep_all(rules(r)) for r in v) / len(v)) for k, v in per.items()]
    assert bag(sensors.driver_alert_rate(spark, root).collect()) == bag(expect)
    a = decoded(root, "alert_messages")
    hours = defaultdict(list)
    for r in a:
        t = parse_time(r["event_time"])
        if t is not None:
            hours[t.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {r.window_start: tuple(r)[2:] for r in alerts.hourly_alert_summary(spark, root).collect()}
    assert got == {k: summary(v) for k, v in hours.items()}
    for q in topics.broker_lag_quantiles(spark, root).collect():
        table_name = {"sensors-sample": "sensor_messages", "samples-enriched": "enriched_messages",
                      "alert-data": "alert_messages"}[q.topic]
        lags = []
        for r in decoded(root, table_name):
            t = parse_time(r["event_time"])
            if t is not None:
                lags.append((r["timestamp"] - t).total_seconds())
        lags.sort()
        n = len(lags)
        assert q.timed == n
        for p, v in ((0.5, q.lag_p50), (0.9, q.lag_p90), (0.99, q.lag_p99)):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
