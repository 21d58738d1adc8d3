"""Add Laplace noise to counts to hide whether any individual is in the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.evaluation import concealed
from maskline.functions.text import sha256_hex
from maskline.operators.report import Questions
from maskline.operators.segments import count_users_by
from maskline.sources.scratch import stash

# Age bands are joined to countries in buckets of about this size, so row size stays bounded as bands are added.
_BANDS_PER_BUNDLE = 1_000


def laplace_noise(secret: str, cell: Column, scale: float) -> Column:
    """Return deterministic Laplace noise seeded by the secret and the cell's string key.

    Repeated queries and recomputation after executor loss give the same value, so the noise cannot be averaged out.
    """
    hash_bits = F.conv(
        F.substring(sha256_hex(F.concat(concealed(f"{secret}:noise:"), cell)), 1, 13),
        16,
        10,
    ).cast("long")
    centered_uniform = (hash_bits + 0.5) / float(16**13) - 0.5
    return -scale * F.signum(centered_uniform) * F.log1p(-2 * F.abs(centered_uniform))


def noisy_user_counts(
    persons: DataFrame, config: Questions, secret: str, epsilon: float = 1.0
) -> DataFrame:
    """Return noisy counts of the provider's users for the cross product of the table's countries and age bands.

    Empty cells are included, since omitting them would reveal that they are empty. Use a new secret for
    each version of the table: two releases with the same noise leak their exact difference.
    """
    if not secret:
        raise ValueError("Noise needs a secret")
    group_cols = ["country", "age_group"]
    cell_counts = _build_country_age_grid(persons).join(
        count_users_by(persons, config, group_cols), group_cols, "left"
    )
    noise = laplace_noise(secret, F.to_json(F.array(*group_cols)), 1 / epsilon)
    return cell_counts.select(
        *group_cols, (F.coalesce("user_count", F.lit(0)) + noise).alias("noisy_count")
    )


def _build_country_age_grid(persons: DataFrame) -> DataFrame:
    """Build the cross product of countries and age bands with a tiled equi-join. The output requires every pair."""
    age_bands = stash(persons.select("age_group").dropna().distinct())
    num_band_buckets = age_bands.count() // _BANDS_PER_BUNDLE + 1
    num_country_buckets = persons.sparkSession.sparkContext.defaultParallelism

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    band_buckets = age_bands.groupBy(
        F.pmod(F.xxhash64("age_group"), num_band_buckets).alias("bundle")
    )
    band_buckets = band_buckets.agg(
        F.collect_list("age_group").alias("bands")
    ).withColumn("strip", explode_range(num_country_buckets))
    countries = (
        persons.select("country")
        .dropna()
        .distinct()
        .withColumn("bundle", explode_range(num_band_buckets))
    )
    tiles = countries.withColumn(
        "strip", F.pmod(F.xxhash64("country"), num_country_buckets)
    ).join(band_buckets, ["bundle", "strip"])
    return tiles.select("country", F.explode("bands").alias("age_group"))
