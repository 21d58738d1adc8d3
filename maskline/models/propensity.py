"""Model the probability of using the provider from country and age band, giving stable rates for small segments.

The log-odds are an intercept plus one effect per country and one per age band. The fit minimizes the log loss over
all people plus an L2 penalty of half the sum of the squared effects.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.functions.counts import sigmoid, total
from maskline.models import two_way_logit
from maskline.operators.report import Questions
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import stash
from maskline.sources.store import Store

FACTORS = ("country", "age_group")

# If everyone or no one is a user, the optimal intercept is infinite. This value gives a probability of exactly 1 or 0.
_SATURATED_LOG_ODDS = 1_000.0


def count_segments(persons_df: DataFrame, config: Questions) -> DataFrame:
    """Count people and users per country and age band. These are the sufficient statistics for the fit."""
    grouped = persons_df.dropna(subset=[*FACTORS, "email_provider"]).groupBy(*FACTORS)
    return stash(
        grouped.agg(
            F.count("*").alias("person_count"),
            F.count_if(config.is_user()).alias("gmail_count"),
        )
    )


def fit(segments_df: DataFrame, location: str) -> Store:
    """Fit the model and save it as the `effects` table, one row per `term` (e.g. 'intercept', 'country=Germany')."""
    person_count, user_count = segments_df.agg(
        total("person_count"), total("gmail_count")
    ).first()
    if user_count in (0, person_count):
        effects_df = _create_effects_df(
            segments_df.sparkSession,
            ["intercept"],
            [_SATURATED_LOG_ODDS if user_count else -_SATURATED_LOG_ODDS],
        )
    else:
        effects_df = _fit_effects(
            segments_df, math.log(user_count / (person_count - user_count))
        )
    store = Store(segments_df.sparkSession, location)
    store.replace("effects", effects_df)
    store.commit()
    return store


def predict(df: DataFrame, store: Store) -> DataFrame:
    """Add the `probability` predicted by the saved model. Unseen countries and age bands have zero effect."""
    effects_df = store.read("effects")
    log_odds = effects_df.filter(F.col("term") == "intercept").select("effect").scalar()
    scored_df = df
    for factor in FACTORS:
        lookup_df = effects_df.withColumnRenamed("effect", f"{factor}_effect")
        scored_df = salted_lookup_join(
            scored_df.withColumn("term", _term(factor)),
            lookup_df,
            ["term"],
            spread_by=df.columns,
        )
        log_odds += F.coalesce(f"{factor}_effect", F.lit(0.0))
    return scored_df.select(*df.columns, sigmoid(log_odds).alias("probability"))


def _fit_effects(segments_df: DataFrame, initial_intercept: float) -> DataFrame:
    """Fit effects for any number of countries and bands to about nine decimal places. Raise on non-convergence."""
    spark = segments_df.sparkSession
    banded_df = segments_df.withColumn("band", _term("age_group"))
    bands = banded_df.select("band").distinct().toArrow().sort_by("band")
    band_index_df = spark.createDataFrame(
        bands.append_column("number", [np.arange(len(bands))])
    )
    by_country = salted_lookup_join(
        banded_df, band_index_df, ["band"], spread_by=["country"]
    ).groupBy(_term("country").alias("term"))
    countries_df = stash(
        by_country.agg(
            F.collect_list(F.struct("number", "person_count", "gmail_count")).alias(
                "cells"
            )
        )
    )
    levels = two_way_logit.fit_column_levels(
        countries_df, np.full(len(bands), initial_intercept)
    )
    shared_effects_df = _create_effects_df(
        spark,
        ["intercept", *bands["band"].to_pylist()],
        [levels.mean(), *levels - levels.mean()],
    )
    return two_way_logit.fit_row_effects(countries_df, levels).union(shared_effects_df)


def _term(factor: str) -> Column:
    return F.concat(F.lit(f"{factor}="), factor)


def _create_effects_df(
    spark: SparkSession, terms: list[str], effects: list[float]
) -> DataFrame:
    return spark.createDataFrame(pa.table({"term": terms, "effect": effects}))
