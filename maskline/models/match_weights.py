"""Unsupervised estimation of per-field match weights for record linkage.

Fits the Fellegi-Sunter model by expectation-maximization. The fit only needs the count of each agreement pattern,
so a single Spark aggregation reduces any number of pairs to at most 32 rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import digits
from maskline.operators.ordering import with_group_positions
from maskline.sources.scratch import materialize_as_parquet

_PROBABILITY_BOUNDS = (0.000001, 0.999999)


def count_agreement_patterns(typed_df: DataFrame) -> DataFrame:
    """Block on last name and country, pair consecutive records in each block, and count pairs per agreement pattern."""
    fields = {
        "firstname": F.lower("firstname"),
        "email": F.lower("email"),
        "phone": digits(F.col("phone")),
        "birthday": F.col("birthday"),
        "street": F.col("address.street"),
    }
    blocking_keys = {
        "lastname": F.lower("lastname"),
        "country": F.col("address.country"),
    }
    df = typed_df.select(
        "seq",
        *(value.alias(name) for name, value in {**blocking_keys, **fields}.items())
    )
    windowed_df = with_group_positions(
        materialize_as_parquet(df.dropna(subset=list(blocking_keys))),
        list(blocking_keys),
        ["seq"],
        carry=list(fields),
    )
    agreements = (
        F.coalesce(F.col(name) == F.col("previous")[name], F.lit(False)).alias(name)
        for name in fields
    )
    return (
        windowed_df.filter(F.col("previous").isNotNull()).groupBy(*agreements).count()
    )


def fit_match_weights(patterns_df: DataFrame, iterations: int = 25) -> DataFrame:
    """Estimate the match prior and each field's agreement probability among matches (m) and non-matches (u)."""
    fields = patterns_df.columns[:-1]
    pattern_matrix = np.array(sorted(patterns_df.collect()), dtype=np.int64).reshape(
        -1, len(fields) + 1
    )
    agreements = pattern_matrix[:, :-1]
    counts = pattern_matrix[:, -1]

    match_prior = 0.5
    m_probs = np.full(len(fields), 0.9)
    u_probs = np.full(len(fields), 0.1)
    for _ in range(iterations if len(counts) else 0):
        match_joint = match_prior * np.where(agreements, m_probs, 1 - m_probs).prod(
            axis=1
        )
        nonmatch_joint = (1 - match_prior) * np.where(
            agreements, u_probs, 1 - u_probs
        ).prod(axis=1)
        matches, nonmatches = (
            counts * joint / (match_joint + nonmatch_joint)
            for joint in (match_joint, nonmatch_joint)
        )
        match_prior = np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS)
        m_probs = np.clip(matches @ agreements / matches.sum(), *_PROBABILITY_BOUNDS)
        u_probs = np.clip(
            nonmatches @ agreements / nonmatches.sum(), *_PROBABILITY_BOUNDS
        )

    weights = pa.table(
        {
            "field": fields,
            "pair_count": np.full(len(fields), counts.sum()),
            "agree_count": counts @ agreements,
            "match_chance": m_probs,
            "nonmatch_chance": u_probs,
            "match_share": np.full(len(fields), match_prior),
        }
    )
    return patterns_df.sparkSession.createDataFrame(weights).filter(
        F.col("pair_count") > 0
    )
