from collections import Counter

from pyspark.sql import functions as F

from carpulse.functions import rules_all, rules_any
from carpulse.operators.alerts import audit_categories, detect_alerts, rule_breakdown
from carpulse.operators.dimensions import car_colors, car_models, car_profile, generate_cars
from carpulse.operators.enrichment import enrich, enriched_counts, join_cars, join_colors, join_models, summarize_enriched
from carpulse.operators.summary import summarize_alerts
from carpulse.schemas import CARS, ENRICHED, READING
from tests.helpers import expected_gear, keep_all, keep_any, rule_values

CARS_ROWS = [
    ("1000001", "100000001", "1", "1"),
    ("1000002", "100000002", "3", "4"),
    ("1000003", "100000003", "7", "3"),
    ("1000004", "100000004", "9", "1"),
    ("1000005", "100000005", "2", "9"),
]

# Edge-case readings: (event_id, car_id, speed, rpm, gear, kept by all rules, kept by any rule).
READINGS = [
    ("e01", "1000001", 121, 6001, 5, True, True),
    ("e02", "1000001", 120, 6001, 5, False, True),
    ("e03", "1000001", 121, 6000, 5, False, True),
    ("e04", "1000001", 121, 6001, 4, False, True),
    ("e05", "1000002", 120, 6000, 4, False, False),
    ("e06", "1000002", 135, 7000, 4, True, True),
    ("e07", "1000002", 135, 7000, 5, False, True),
    ("e08", "1000003", 200, 8000, 1, True, True),
    ("e09", "1000003", 14, 0, 1, False, True),
    ("e10", "1000003", 15, 900, 1, False, False),
    ("e11", "1000003", 195, 1000, 7, False, True),
    ("e12", "1000001", None, 7000, 3, False, True),
    ("e13", "1000001", None, 1000, 3, False, False),
    ("e14", "1999999", 150, 7000, 1, False, False),
    ("e15", "1000004", 150, 7000, 1, False, False),
    ("e16", "1000005", 150, 7000, 1, False, False),
    ("e17", None, 150, 7000, 1, False, False),
]


def readings_df(spark, rows=READINGS):
    data = [(e, f"2024-01-01 10:00:{e[1:]}", c, s, r, g) for e, c, s, r, g, *_ in rows]
    return spark.createDataFrame(data, READING)


def profile(spark, cars=CARS_ROWS, colors=None):
    return car_profile(spark.createDataFrame(cars, CARS), car_models(spark), colors or car_colors(spark))


def test_enrichment_edge_cases(spark):
    e = enrich(readings_df(spark), profile(spark))
    got = {r.event_id: r for r in e.collect()}
    assert sorted(got) == [f"e{i:02d}" for i in range(1, 14)]
    assert got["e06"].expected_gear == 5
    assert got["e09"].expected_gear == 0
    assert got["e12"].expected_gear is None
    assert got["e08"].color_name == "Gray"
    assert (got["e02"].brand_name, got["e02"].model_name, got["e02"].driver_id) == ("Mazda", "3", "100000001")
    assert e.columns == ["event_id", "event_time", "car_id", "speed", "rpm", "gear", "driver_id",
                         "brand_name", "model_name", "color_name", "expected_gear"]


def test_alert_rules_all_and_any(spark):
    e = enrich(readings_df(spark), profile(spark))
    all_ids = sorted(r.event_id for r in detect_alerts(e, match="all").collect())
    any_ids = sorted(r.event_id for r in detect_alerts(e, match="any").collect())
    assert all_ids == [x[0] for x in READINGS if x[5]]
    assert any_ids == [x[0] for x in READINGS if x[6]]


def test_summary_of_alerts(spark):
    e = enrich(readings_df(spark), profile(spark))
    assert tuple(summarize_alerts(detect_alerts(e, match="all")).first()) == (3, 1, 1, 0, 200, 5, 8000)
    assert tuple(summarize_alerts(detect_alerts(e, match="any")).first()) == (10, 5, 2, 0, 200, 7, 8000)
    assert tuple(summarize_alerts(e.limit(0)).first()) == (0, None, None, None, None, None, None)


def test_repeated_car_row_multiplies_and_silver_counts(spark):
    cars = CARS_ROWS + [CARS_ROWS[2]]
    colors = spark.createDataFrame([("1", "Black"), ("3", "SILVER"), ("4", "White")], "color_id string, color_name string")
    e = enrich(readings_df(spark), profile(spark, cars, colors))
    per_event = Counter(r.event_id for r in e.collect())
    assert per_event["e08"] == 2 and per_event["e01"] == 1
    s = summarize_alerts(detect_alerts(e, match="all")).first()
    assert (s.num_of_rows, s.num_of_silver) == (4, 2)


def test_join_steps_match_brute_force(spark):
    cars = CARS_ROWS + [CARS_ROWS[0], (None, "1", "1", "1"), ("1000006", None, " 4", "04")]
    r = readings_df(spark)
    c = spark.createDataFrame(cars, CARS)
    jc = join_cars(r, c)
    expect = [(e, c2[1], c2[2], c2[3]) for e, cid, *_ in READINGS for c2 in cars if cid is not None and c2[0] == cid]
    assert Counter((x.event_id, x.driver_id, x.model_id, x.color_id) for x in jc.collect()) == Counter(expect)
    jm = join_models(jc, car_models(spark))
    assert {x.model_id for x in jm.collect()} == {"1", "2", "3", "7"}
    jk = join_colors(jc, car_colors(spark))
    assert Counter(x.event_id for x in jk.collect()) == Counter(e for e, *_ in expect if e != "e16")


def test_rule_breakdown_and_audit(spark):
    e = enrich(readings_df(spark), profile(spark))
    rows = e.collect()
    expect = Counter(rule_values(r.speed, r.rpm, r.gear, r.expected_gear) for r in rows)
    got = {(x.speed_rule, x.rpm_rule, x.gear_rule): x.rows for x in rule_breakdown(e).collect()}
    assert got == dict(expect)
    alerts = e.select(*[F.col(c) for c in READING.names], F.col("expected_gear").cast("double"),
                      "driver_id", "brand_name", "model_name", "color_name")
    nulls = spark.createDataFrame([tuple([None] * 11)], ENRICHED)
    audit = {x.category: x.records for x in audit_categories(alerts.unionByName(nulls), ENRICHED.names).collect()}
    rules = [rule_values(r.speed, r.rpm, r.gear, r.expected_gear) for r in rows]
    assert audit["undecodable"] == 1
    assert audit["all_rules"] == sum(keep_all(x) for x in rules)
    assert audit["some_rules"] == sum(keep_any(x) and not keep_all(x) for x in rules)
    assert audit["no_rule"] == sum(all(v is False for v in x) for x in rules)
    assert audit["undetermined"] == sum((not keep_any(x)) and any(v is None for v in x) for x in rules)


def test_generated_cars_are_unique(spark):
    cars = generate_cars(spark, 5000, seed=7).collect()
    assert len({c.car_id for c in cars}) == 5000
    assert all(len(c.car_id) == 7 and len(c.driver_id) == 9 for c in cars)
    assert {c.model_id for c in cars} == {str(i) for i in range(1, 8)}
    assert expected_gear(135) == 5


def test_summary_from_per_car_partials(spark):
    r, p = readings_df(spark), profile(spark)
    assert tuple(summarize_enriched(r, p, rules_all()).first()) == (3, 1, 1, 0, 200, 5, 8000)
    assert tuple(summarize_enriched(r, p, rules_any()).first()) == (10, 5, 2, 0, 200, 7, 8000)
    assert tuple(summarize_enriched(r.limit(0), p).first()) == (0, None, None, None, None, None, None)
    repeated = profile(spark, CARS_ROWS + [CARS_ROWS[2]])
    assert summarize_enriched(r, repeated, rules_all()).first().num_of_rows == 4


def test_counts_from_per_car_partials(spark):
    r, p = readings_df(spark), profile(spark, CARS_ROWS + [CARS_ROWS[0]])
    counted = enriched_counts(r, p, all_rules=F.coalesce(rules_all(), F.lit(False)))
    by_flag = {row.all_rules: row.n for row in counted.groupBy("all_rules").agg(F.sum("rows").alias("n")).collect()}
    rows = enrich(r, p).collect()
    assert sum(by_flag.values()) == len(rows)
    assert by_flag.get(True, 0) == detect_alerts(enrich(r, p), match="all").count()
