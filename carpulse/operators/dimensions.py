"""Dimension tables: the fixed model and color lists, generated cars, loading,
and the car profile that joins a car to its model and color."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carpulse.functions.columns import uniform_int
from carpulse.schemas import CAR_COLORS, CAR_MODELS, CARS
from carpulse.sources.tables import load, preview, table_path, write_table

# The original fleet's car models: (model_id, car_brand, car_model).
FLEET_MODELS = [
    ("1", "Mazda", "3"),
    ("2", "Mazda", "6"),
    ("3", "Toyota", "Corolla"),
    ("4", "Hyundai", "i20"),
    ("5", "Kia", "Sportage"),
    ("6", "Kia", "Rio"),
    ("7", "Kia", "Picanto"),
]

# The original fleet's car colors: (color_id, color_name).
FLEET_COLORS = [
    ("1", "Black"),
    ("2", "Red"),
    ("3", "Gray"),
    ("4", "White"),
    ("5", "Green"),
    ("6", "Blue"),
    ("7", "Pink"),
]


def car_models(spark: SparkSession) -> DataFrame:
    """The fixed model dimension."""
    return spark.createDataFrame(FLEET_MODELS, CAR_MODELS)


def car_colors(spark: SparkSession) -> DataFrame:
    """The fixed color dimension."""
    return spark.createDataFrame(FLEET_COLORS, CAR_COLORS)


def generate_cars(spark: SparkSession, n: int = 20, seed: int = 0, n_models: int = 7, n_colors: int = 7) -> DataFrame:
    """``n`` cars with unique numeric-text car ids, 9-digit driver ids and
    uniform model and color keys.

    ``car_id`` is an affine permutation of the row number modulo a power of ten
    at least ``n``, so ids are unique by construction and need no shuffle to
    deduplicate; draws are hashes of (seed, row), so they do not depend on
    partitioning.
    """
    modulus = 10 ** max(6, len(str(max(n - 1, 1))))
    # 618033 is coprime to every power of ten, so the map below is a bijection.
    car = F.lit(modulus) + F.pmod(F.col("id") * F.lit(618033) + F.lit(seed), F.lit(modulus))
    return spark.range(n).select(
        car.cast("string").alias("car_id"),
        (F.lit(100_000_000) + uniform_int(0, 99_999_999, "id", seed=seed, field="driver")).cast("string").alias("driver_id"),
        uniform_int(1, n_models, "id", seed=seed, field="model").cast("string").alias("model_id"),
        uniform_int(1, n_colors, "id", seed=seed, field="color").cast("string").alias("color_id"),
    )


def build_dimensions(spark: SparkSession, root: str, n_cars: int = 20, seed: int = 0, show: bool = True) -> None:
    """Create and store the three dimension tables under ``root``, replacing them."""
    tables = {
        "car_models": car_models(spark),
        "car_colors": car_colors(spark),
        "cars": generate_cars(spark, n_cars, seed),
    }
    for name, df in tables.items():
        if show:
            preview(df)
        write_table(df, table_path(root, name))


def car_profile(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """One row per (cars row, matching model row, matching color row).

    Joining the dimensions with each other before they meet the readings turns
    three joins on the large side into one.  Inner equi-joins on exact strings:
    a null or unknown key drops the car row; a repeated key multiplies it.  The
    planner broadcasts the model and color sides when their estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise,
    so a dimension that grows never has to fit in executor memory.
    """
    m = models.select("model_id", F.col("car_brand").alias("brand_name"), F.col("car_model").alias("model_name"))
    c = colors.select("color_id", "color_name")
    return (
        cars.select("car_id", "driver_id", "model_id", "color_id")
        .join(m, "model_id")
        .join(c, "color_id")
        .select("car_id", "driver_id", "brand_name", "model_name", "color_name")
    )


@dataclass
class Dimensions:
    """The three static sides of enrichment, and the car profile built from them."""

    cars: DataFrame
    models: DataFrame
    colors: DataFrame
    profile: DataFrame

    def unpersist(self) -> None:
        self.profile.unpersist()


def load_dimensions(spark: SparkSession, root: str, cache: bool = False, suffix: str = "") -> Dimensions:
    """Load the dimensions from ``root`` and derive the car profile.

    With ``cache`` (for long-running streams) the profile is written once to
    the shared checkpoint folder and kept in memory and on disk. It is not
    partitioned by car: a join shuffles both sides, so that adaptive execution
    can split a hot car's partition.  The checkpoint cuts the lineage back to the tables: a block lost
    with an executor is rebuilt from the snapshot, never from tables that may
    have been rewritten since.  The tables are read once, when the job starts;
    restart the job to pick up rebuilt tables.  ``suffix`` ends the tables'
    names, for another version kept beside the one in use.
    """
    cars = load(spark, root, f"cars{suffix}").select(*CARS.names)
    models = load(spark, root, f"car_models{suffix}").select(*CAR_MODELS.names)
    colors = load(spark, root, f"car_colors{suffix}").select(*CAR_COLORS.names)
    profile = car_profile(cars, models, colors)
    if cache:
        profile = profile.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    return Dimensions(cars, models, colors, profile)
