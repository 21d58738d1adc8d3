"""Detect records that pass validation but are outliers relative to the rest of the table.

Each check computes one metric and derives its threshold from quantiles, which are robust to outliers.
A finding's `excess` is the ratio of the metric to that threshold.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import parse_birth_date
from maskline.functions.times import utc_day
from maskline.operators.cleaning import clean
from maskline.operators.decoding import decode_typed
from maskline.operators.reshaping import unpivot_fields
from maskline.operators.skew import salted_lookup_join
from maskline.session import run_concurrently
from maskline.sources.scratch import stash

# Multipliers that turn each metric's baseline into its outlier threshold.
_FREQUENCY_FACTOR = 4
_DISTANCE_FACTOR = 20
_NAME_LENGTH_FACTOR = 5
_AGE_SPREAD_FACTOR = 3

_MIN_CITY_POINTS = 5
_EARTH_RADIUS_KM = 6371.0


def find_anomalous_records(typed_df: DataFrame) -> DataFrame:
    """Return `seq`, comma-separated `reasons` and `score` (the maximum excess) for each valid but anomalous record."""
    df = stash(
        clean(decode_typed(typed_df)).select(
            "seq",
            F.concat_ws(" ", "firstname", "lastname").alias("name"),
            "email",
            F.nullif("phone", F.lit("")).alias("phone"),
            parse_birth_date(F.col("birthday")).alias("born"),
            utc_day(F.col("fetched_at")).alias("fetch_day"),
            "city",
            "country",
            "address.latitude",
            "address.longitude",
        )
    )
    check_dfs = run_concurrently(
        typed_df.sparkSession,
        lambda: _find_frequency_outliers(df),
        lambda: _find_coordinate_outliers(df),
    )
    findings_df = reduce(
        DataFrame.unionByName, [*check_dfs, _find_value_outliers(df)]
    ).filter(F.col("excess") > 1)
    return findings_df.groupBy("seq").agg(
        F.array_join(F.sort_array(F.collect_list("field")), ",").alias("reasons"),
        F.max("excess").alias("score"),
    )


def _find_frequency_outliers(df: DataFrame) -> DataFrame:
    """Flag values shared by far more distinct people or records than the 99th percentile for that check."""
    person_cols = ("name", "born")
    cols_by_reason = {
        "test_person": ((*person_cols, "email"), ("seq",)),
        "placeholder_email": (("email",), person_cols),
        "placeholder_phone": (("phone",), person_cols),
        "default_birthday": (("born",), person_cols),
    }
    hashes_by_reason = {
        reason: F.when(
            F.col(value_cols[0]).isNotNull(),
            F.array(F.xxhash64(*value_cols), F.xxhash64(*entity_cols)),
        )
        for reason, (value_cols, entity_cols) in cols_by_reason.items()
    }
    hash_pair = F.col("value")
    values_df = (
        unpivot_fields(df, hashes_by_reason, ["seq"])
        .dropna()
        .withColumns({"value": hash_pair[0], "holder": hash_pair[1]})
    )
    counts_df = stash(
        values_df.groupBy("field", "value").agg(
            F.count_distinct("holder").alias("holders")
        )
    )
    # One row per check, so this is safe to broadcast.
    baselines_df = F.broadcast(
        counts_df.groupBy("field").agg(
            F.percentile_approx("holders", 0.99).alias("ordinary")
        )
    )
    excess = F.col("holders") / (F.col("ordinary") * _FREQUENCY_FACTOR)
    outliers_df = (
        counts_df.join(baselines_df, "field")
        .select("field", "value", excess.alias("excess"))
        .filter(F.col("excess") > 1)
    )
    return salted_lookup_join(
        values_df, outliers_df, ["field", "value"], spread_by=["seq"], how="inner"
    ).select("seq", "field", "excess")


def _find_coordinate_outliers(df: DataFrame) -> DataFrame:
    """Score each record's distance from its city's median coordinates against the overall median distance."""
    city_keys = ["city", "country"]
    coordinates_df = (
        df.select("seq", *city_keys, "latitude", "longitude")
        .dropna()
        .filter(_coordinate_bounds_ratio() <= 1)
    )
    centres_df = (
        coordinates_df.drop("seq")
        .distinct()
        .groupBy(*city_keys)
        .agg(
            F.count("*").alias("points"),
            *(
                F.percentile_approx(axis, 0.5, 100).alias(f"city_{axis}")
                for axis in ("latitude", "longitude")
            ),
        )
    )
    joined_df = salted_lookup_join(
        coordinates_df,
        centres_df.filter(F.col("points") >= _MIN_CITY_POINTS),
        city_keys,
        spread_by=["seq"],
        how="inner",
    )
    distances_df = stash(joined_df.select("seq", _km_from_city().alias("km")))
    baseline_km = F.greatest(
        distances_df.agg(F.percentile_approx("km", 0.5)).scalar(), F.lit(1.0)
    )
    excess = F.col("km") / (baseline_km * _DISTANCE_FACTOR)
    return distances_df.select(
        "seq", F.lit("far_from_city").alias("field"), excess.alias("excess")
    )


def _find_value_outliers(df: DataFrame) -> DataFrame:
    """Score records for extreme ages, overlong names, birth dates after the fetch date and out-of-range coordinates."""
    age = F.datediff("fetch_day", "born") / 365.25
    baseline_stats = F.struct(
        F.percentile_approx(age, [0.25, 0.5, 0.75]).alias("ages"),
        F.percentile_approx(F.length("name"), 0.5).alias("name_length"),
    )
    persons_df = df.groupBy("name", "born").agg(F.min("fetch_day").alias("fetch_day"))
    df = df.withColumn("ordinary", persons_df.agg(baseline_stats).scalar())
    q1, median, q3 = (F.col("ordinary.ages")[index] for index in range(3))
    excess_by_reason = {
        "implausible_age": F.abs(age - median)
        / (F.greatest(q3 - q1, F.lit(1.0)) * _AGE_SPREAD_FACTOR),
        "born_after_fetch": 1 - age / 100,
        "overlong_name": F.length("name")
        / (F.col("ordinary.name_length") * _NAME_LENGTH_FACTOR),
        "off_the_map": _coordinate_bounds_ratio(),
    }
    return unpivot_fields(df, excess_by_reason, ["seq"], value="excess")


def _coordinate_bounds_ratio() -> Column:
    return F.nanvl(
        F.greatest(F.abs("latitude") / 90, F.abs("longitude") / 180),
        F.lit(float("inf")),
    )


def _km_from_city() -> Column:
    """Return the great-circle distance to the city centre in km, using the haversine formula."""
    lat = F.radians("latitude")
    city_lat = F.radians("city_latitude")
    delta_lon = F.radians(F.col("longitude") - F.col("city_longitude"))
    haversine = (
        F.sin((lat - city_lat) / 2) ** 2
        + F.cos(lat) * F.cos(city_lat) * F.sin(delta_lon / 2) ** 2
    )
    return 2 * _EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))
