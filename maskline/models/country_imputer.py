"""Predict a typed record's country from its phone, city, postal code and coordinates.

Each record yields features (the `clue` column), such as a dialling code or a grid cell. The model is a lookup table
mapping each training feature to its most frequent country and a reliability score. Predictions are a weighted vote
over a record's features. The model grows with the data, so it is joined like any other table.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import digits, value_shape
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import stash
from maskline.sources.store import Store

logger = logging.getLogger(__name__)

_DIALLING_CODE_LENGTHS = (2, 3, 4)
_GRID_CELL_DEGREES = (0.25, 1.0, 4.0)

# Raising reliabilities to this power lets one strong feature outweigh several weak ones.
_VOTE_SHARPNESS = 4


def has_country() -> Column:
    return F.coalesce(F.col("address.country") != "", F.lit(False))


def train(records: DataFrame, location: str) -> Store:
    """Train on the records that have a country, and save the model as the `clues` table."""
    counts = (
        _extract_features(records.filter(has_country()), "address.country")
        .groupBy("clue", "country")
        .count()
    )
    stats = counts.groupBy("clue").agg(
        F.max(F.struct("count", "country")).alias("best"), F.sum("count").alias("seen")
    )
    # Smooth the denominator so that a feature seen only once is not treated as certain.
    reliability = F.col("best.count") / (F.col("seen") + 1)
    store = Store(records.sparkSession, location)
    store.replace(
        "clues", stats.select("clue", "best.country", reliability.alias("reliability"))
    )
    store.commit()
    return store


def predict(records: DataFrame, store: Store) -> DataFrame:
    """Apply the saved model, returning `seq`, `given_country`, `predicted_country` and a `confidence` from 0 to 1."""
    group_keys = ["seq", "given_country"]
    features = _extract_features(
        records, "seq", F.col("address.country").alias("given_country")
    )
    feature_sample = _extract_features(records.sample(0.01, seed=0))
    joined = salted_lookup_join(
        features, store.read("clues"), ["clue"], spread_by=["seq"], like=feature_sample
    ).repartition("seq")
    votes = joined.groupBy(*group_keys, "country").agg(
        F.sum(F.pow("reliability", _VOTE_SHARPNESS)).alias("votes"),
        F.max("reliability").alias("reliability"),
    )
    top_countries = votes.groupBy(*group_keys).agg(
        F.max(F.struct("votes", "country", "reliability")).alias("winner"),
        F.sum("votes").alias("all_votes"),
    )
    confidence = F.coalesce(
        F.col("winner.reliability") * F.col("winner.votes") / F.col("all_votes"),
        F.lit(0.0),
    )
    return top_countries.select(
        *group_keys,
        F.col("winner.country").alias("predicted_country"),
        confidence.alias("confidence")
    )


def train_and_test(records: DataFrame, cutoff: datetime, location: str) -> DataFrame:
    """Train on labelled records fetched before `cutoff` and predict all others, saving the accuracy as `quality`."""
    is_training_row = has_country() & (F.col("fetched_at") < cutoff)
    store = train(records.filter(is_training_row), location)
    predictions = stash(predict(records.filter(~is_training_row), store))

    is_correct = F.col("given_country").eqNullSafe(F.col("predicted_country"))
    test_set = predictions.filter(F.col("given_country") != "")
    metrics = (
        test_set.agg(
            F.count("*").alias("tested"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
        .first()
        .asDict()
    )
    store.replace_document("quality", metrics)
    store.commit()
    logger.info("Country model on later records: %s", metrics)
    return predictions


def _extract_features(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return one row per record and feature, where `clue` is a hash of the feature's index and value."""
    phone = digits(F.col("phone"))
    zipcode = F.upper(F.trim("address.zipcode"))
    latitude = F.col("address.latitude")
    longitude = F.col("address.longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    features = [
        # A constant feature shared by every record, which acts as a prior for the most frequent country.
        F.lit("anyone"),
        F.lower(F.trim("address.city")),
        zipcode,
        value_shape(zipcode),
        *(F.substring(phone, 1, length) for length in _DIALLING_CODE_LENGTHS),
        *(
            F.when(
                in_range, F.array(F.floor(latitude / size), F.floor(longitude / size))
            )
            for size in _GRID_CELL_DEGREES
        ),
    ]
    hashes = (
        F.when(value.isNotNull(), F.xxhash64(F.lit(index), value))
        for index, value in enumerate(features)
    )
    feature_arrays = records.select(*passthrough_cols, F.array(*hashes).alias("clue"))
    return feature_arrays.withColumn("clue", F.explode_outer("clue")).dropna(
        subset=["clue"]
    )
