from collections import Counter

from carpulse.operators import audits
from carpulse.schemas import CAR_COLORS, CAR_MODELS, CARS, READING

MODELS = [("1", "A", "a"), ("2", "B", "b"), ("2", "B", "b2"), (None, "C", "c"), ("4", "D", None)]
COLORS = [("1", "Black"), ("2", "white "), ("3", None), (None, "Red")]
# Cars with repeats, conflicts, nulls and keys that match no dimension row.
CARS_ROWS = [
    ("10", "d1", "1", "1"),
    ("10", "d1", "1", "1"),
    ("11", "d2", "2", "2"),
    ("11", "d3", "2", "9"),
    ("12", None, "04", "1"),
    ("13", "d4", "1", " 1"),
    ("14", "d5", None, None),
    (None, "d6", "1", "1"),
    ("15", "d7", "4", "3"),
]
READINGS = [("r1", "t", "10", 1, 1, 1), ("r2", "t", "11", 1, 1, 1), ("r3", "t", "12", 1, 1, 1),
            ("r4", "t", "13", 1, 1, 1), ("r5", "t", "99", 1, 1, 1), ("r6", "t", None, 1, 1, 1),
            ("r7", "t", "10", 1, 1, 1), ("r8", "t", "15", 1, 1, 1), ("r9", "t", "14", 1, 1, 1)]


def frames(spark):
    return (spark.createDataFrame(READINGS, READING), spark.createDataFrame(CARS_ROWS, CARS),
            spark.createDataFrame(MODELS, CAR_MODELS), spark.createDataFrame(COLORS, CAR_COLORS))


def combos(car_id):
    n = 0
    for c in CARS_ROWS:
        if c[0] == car_id:
            n += sum(1 for m in MODELS if m[0] is not None and m[0] == c[2]) * sum(1 for k in COLORS if k[0] is not None and k[0] == c[3])
    return n


def reason(car_id):
    if car_id is None:
        return "null_car_id"
    rows = [c for c in CARS_ROWS if c[0] == car_id]
    if not rows:
        return "unknown_car"
    if not any(c[2] is not None and any(m[0] == c[2] for m in MODELS) for c in rows):
        return "unknown_model"
    if combos(car_id) == 0:
        return "unknown_color"
    return "enriched"


def test_enrichment_drops(spark):
    r, c, m, k = frames(spark)
    got = {x.reason: x.records for x in audits.enrichment_drops(r, c, m, k).collect()}
    expect = Counter(reason(x[2]) for x in READINGS)
    assert got == {k2: expect.get(k2, 0) for k2 in audits.DROP_REASONS}


def test_car_fanout(spark):
    r, c, m, k = frames(spark)
    got = {x.car_id: tuple(x)[1:] for x in audits.car_fanout(r, c, m, k).collect()}
    rows = Counter(x[0] for x in CARS_ROWS if x[0] is not None)
    reads = Counter(x[2] for x in READINGS)
    assert got == {cid: (n, reads[cid], reads[cid] * combos(cid)) for cid, n in rows.items() if n >= 2}


def test_car_key_audit(spark):
    _, c, m, k = frames(spark)
    got = {x.check: x["count"] for x in audits.car_key_audit(c, m, k).collect()}
    per = Counter(x[0] for x in CARS_ROWS if x[0] is not None)
    variants = {cid: len({x[1:] for x in CARS_ROWS if x[0] == cid}) for cid in per}
    model_keys = {x[0] for x in MODELS if x[0] is not None}
    color_keys = {x[0] for x in COLORS if x[0] is not None}
    assert got == {
        "null_car_id": 1, "null_driver_id": 1, "null_model_id": 1, "null_color_id": 1,
        "repeated_car_id": sum(n for n in per.values() if n > 1),
        "conflicting_car_id": sum(1 for v in variants.values() if v > 1),
        "unknown_model_id": sum(1 for x in CARS_ROWS if x[2] is not None and x[2] not in model_keys),
        "unknown_color_id": sum(1 for x in CARS_ROWS if x[3] is not None and x[3] not in color_keys),
    }


def test_dimension_key_audit(spark):
    _, _, m, k = frames(spark)
    got = {(x.table_name, x.key_value): x.rows for x in audits.dimension_key_audit(m, k).collect()}
    assert got == {("car_models", "2"): 2, ("car_models", None): 1, ("car_colors", None): 1}
