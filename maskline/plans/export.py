"""Export the masked table partitioned by country, with a manifest for verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import sha256_hex
from maskline.operators.skew import repartition_with_salt
from maskline.sources.store import Store


def country_folder(country: Column) -> Column:
    """Return a path-safe partition value for a country, such as 'germany-80db4ccdca106d37'.

    The raw name is unsafe: Spark writes null and the empty string to the same partition, some file systems are
    case-insensitive, and a long name can exceed path length limits.
    """
    slug = F.substring(F.regexp_replace(F.lower(country), "[^a-z]+", "_"), 1, 40)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.substring(sha256_hex(country), 1, 16)),
        F.lit("unknown"),
    )


def export_by_country(persons: DataFrame, location: str) -> Store:
    """Overwrite the export at `location` with the tables `persons`, partitioned by country, and `manifest`.

    The manifest statistics are computed by reading back the written files.
    """
    store = Store(persons.sparkSession, location)
    repartitioned = repartition_with_salt(persons, ["country"], spread_by=["id"])
    export_rows = repartitioned.withColumn(
        "country_folder", country_folder(F.col("country"))
    )
    store.replace("persons", export_rows, partition_by=["country_folder"])
    by_country = store.read("persons").groupBy("country", "country_folder")
    manifest = by_country.agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_distinct("city").alias("distinct_cities"),
    )
    store.replace("manifest", manifest)
    store.commit()
    return store


def read_country(export: Store, country: str | None) -> DataFrame:
    """Read one country's rows, scanning only its partition."""
    target_country = F.lit(country).cast("string")
    rows = export.read("persons").filter(
        F.col("country_folder") == country_folder(target_country)
    )
    return rows.filter(F.col("country").eqNullSafe(target_country)).drop(
        "country_folder"
    )
