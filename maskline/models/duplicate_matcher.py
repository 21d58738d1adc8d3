"""Supervised entity resolution: classify whether two typed records refer to the same person."""

import logging
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import parse_birth_date
from maskline.functions.counts import sigmoid
from maskline.functions.text import digits
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import stash
from maskline.sources.store import Store

logger = logging.getLogger(__name__)

# Fields compared by edit similarity as well as equality.
_FUZZY_MATCH_FIELDS = ("firstname", "lastname", "email", "birthday")

# Interaction features that separate true matches from relatives (same address), twins (same address and birthday)
# and unrelated people with the same name.
_JOINT_AGREEMENTS = (
    ("firstname", "birthday"),
    ("firstname", "phone"),
    ("firstname", "email"),
    ("firstname", "street"),
    ("birthday", "email"),
    ("email", "phone"),
)


def compare_pairs(pairs_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Return the pairs whose `seq_a` and `seq_b` both exist, with an added `evidence` struct of features.

    Every feature is numeric, non-null and symmetric in the two records.
    """
    fields = _comparable_fields()
    paired_seqs_df = pairs_df.select(
        F.explode(F.array("seq_a", "seq_b")).alias("seq")
    ).distinct()
    records_df = typed_df.join(paired_seqs_df, "seq", "semi")
    records_df = stash(
        records_df.select(
            "seq", F.struct(*(value.alias(name) for name, value in fields.items()))
        )
    )
    joined_df = pairs_df
    for side in "ab":
        joined_df = salted_lookup_join(
            joined_df,
            records_df.toDF(f"seq_{side}", side),
            [f"seq_{side}"],
            pairs_df.columns,
            how="inner",
        )

    a, b = F.col("a"), F.col("b")
    similarity = {
        name: _edit_similarity(a[name], b[name]) for name in _FUZZY_MATCH_FIELDS
    }
    agreements = {
        **{name: a[name] == b[name] for name in fields},
        "firstname": similarity["firstname"] >= 0.7,
    }
    features = {
        **{f"same_{name}": a[name] == b[name] for name in fields},
        **{f"other_{name}": a[name] != b[name] for name in fields},
        **{f"similar_{name}": value for name, value in similarity.items()},
        **{
            f"same_{first}_and_{second}": agreements[first] & agreements[second]
            for first, second in _JOINT_AGREEMENTS
        },
    }
    feature_exprs = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return joined_df.select(
        *pairs_df.columns, F.struct(*feature_exprs).alias("evidence")
    )


def train(features_df: DataFrame, location: str) -> Store:
    """Fit a logistic regression on the pairs with a `same_person` label and save it as the `model` document."""
    training_df = features_df.select(
        "evidence.*", F.col("same_person").cast("double").alias("label")
    ).dropna()
    feature_cols = training_df.columns[:-1]
    # With no training data, the coefficients stay zero and every pair scores 0.5.
    intercept = 0.0
    weights = [0.0] * len(feature_cols)
    if not training_df.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(training_df)
        # The IRLS solver takes Newton steps, so it needs a few passes over the data where a gradient method needs dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, maxIter=20, tol=0.01
        )
        model = estimator.fit(assembled_df)
        if model.summary.numIterations >= estimator.getMaxIter():
            logger.warning(
                "The matcher has not converged in %d passes over the pairs",
                estimator.getMaxIter(),
            )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    store = Store(features_df.sparkSession, location)
    store.replace_document(
        "model", {"intercept": intercept, "weights": dict(zip(feature_cols, weights))}
    )
    store.commit()
    return store


def score(features_df: DataFrame, store: Store) -> DataFrame:
    """Score pairs with the saved model, replacing `evidence` with `match_score` and `is_match`."""
    model = store.read_document("model")
    terms = (
        F.col("evidence")[name] * weight for name, weight in model["weights"].items()
    )
    scored_df = features_df.withColumn(
        "match_score", sigmoid(sum(terms, F.lit(model["intercept"])))
    )
    return scored_df.withColumn("is_match", F.col("match_score") >= 0.5).drop(
        "evidence"
    )


def train_and_test(
    reviews_df: DataFrame, typed_df: DataFrame, cutoff: datetime, location: str
) -> DataFrame:
    """Train on reviews before `cutoff`, score the later ones, and save the evaluation metrics as `quality`."""
    features_df = stash(compare_pairs(reviews_df, typed_df))
    is_before_cutoff = F.col("reviewed_at") < cutoff
    store = train(features_df.filter(is_before_cutoff), location)
    scored_df = score(features_df.filter(~is_before_cutoff), store)

    prediction = F.col("is_match")
    label = F.col("same_person")
    metrics_df = scored_df.filter(label.isNotNull()).agg(
        F.count("*").alias("verdicts"),
        F.try_divide(F.count_if(prediction & label), F.count_if(prediction)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(prediction & label), F.count_if(label)).alias("recall"),
        F.try_divide(F.count_if(prediction == label), F.count("*")).alias("accuracy"),
    )
    metrics = metrics_df.first().asDict()
    store.replace_document("quality", metrics)
    store.commit()
    logger.info("Duplicate matcher on later reviews: %s", metrics)
    return scored_df


def _comparable_fields() -> dict[str, Column]:
    def normalize(column: str) -> Column:
        return F.lower(F.btrim(column, F.lit(' \t\r\n"')))

    fields = {
        **{
            name: normalize(name)
            for name in ("firstname", "lastname", "email", "gender", "website")
        },
        **{
            name: normalize(f"address.{name}") for name in ("street", "city", "country")
        },
        "phone": digits(F.col("phone")),
        "birthday": F.coalesce(
            parse_birth_date(F.col("birthday")).cast("string"), normalize("birthday")
        ),
    }
    return {name: F.nullif(value, F.lit("")) for name, value in fields.items()}


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, from 0 (entirely different) to 1 (equal)."""
    normalized_distance = F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right)
    )
    return F.when(left == right, 1.0).otherwise(1 - normalized_distance)
