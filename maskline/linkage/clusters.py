"""Entity resolution: cluster typed records into people by shared emails and phone numbers.

The small side of every join is materialized, so adaptive query execution can split skewed contact or cluster keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.text import digits, normalize_email
from maskline.linkage.components import connected_components
from maskline.operators.masking import extract_typed_attributes
from maskline.sources.scratch import stash, materialize_as_parquet

MIN_PHONE_DIGITS = 7

# Contacts with more distinct birthdays than this are treated as placeholders and excluded from linkage.
MAX_BIRTHDAYS_PER_CONTACT = 5


def assign_clusters(typed_records: DataFrame) -> DataFrame:
    """Assign each `seq` a `cluster_id`: the minimum `seq` among records transitively linked by shared contacts."""
    phone = F.col("phone")
    # Emails contain an @ and phone numbers do not, so they can share a column without collisions.
    contacts = F.array(
        normalize_email(F.col("email")),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    record_contacts = typed_records.withColumn("phone", digits(phone)).select(
        "seq", "birthday", F.explode(contacts).alias("contact")
    )
    record_contacts = stash(record_contacts.dropna(subset=["contact"]))
    contact_stats = record_contacts.groupBy("contact").agg(
        F.min("seq").alias("anchor"),
        F.max("seq").alias("last"),
        F.count_distinct("birthday").alias("birthdays"),
    )
    is_link = (F.col("birthdays") <= MAX_BIRTHDAYS_PER_CONTACT) & (
        F.col("anchor") < F.col("last")
    )
    links = materialize_as_parquet(
        contact_stats.filter(is_link).select("contact", "anchor")
    )

    # Map each record to the anchor (first record) of each of its contacts. Only records with two distinct anchors
    # produce an edge, so the graph is much smaller than the table.
    record_anchors = record_contacts.join(links, "contact").select("seq", "anchor")
    records = record_anchors.unionByName(
        typed_records.select("seq"), allowMissingColumns=True
    ).groupBy("seq")
    records = stash(
        records.agg(
            F.coalesce(F.min("anchor"), "seq").alias("node"),
            F.max("anchor").alias("other"),
        )
    )
    components = connected_components(
        records.select(F.col("node").alias("a"), F.col("other").alias("b"))
    )
    return records.join(components, "node", "left").select(
        "seq", F.coalesce("root", "node").alias("cluster_id")
    )


def with_cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Add `cluster_size` to the result of `assign_clusters`."""
    clusters = stash(clusters)
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    joined = clusters.join(
        materialize_as_parquet(sizes.filter(F.col("cluster_size") > 1)),
        "cluster_id",
        "left",
    )
    return joined.select(
        *clusters.columns, F.coalesce("cluster_size", F.lit(1)).alias("cluster_size")
    )


def build_golden_records(typed_records: DataFrame, reference_year: int) -> DataFrame:
    """Build one masked golden record per cluster from the latest non-null location, age band and email provider."""

    def latest_non_null(*columns: str) -> Column:
        is_complete = F.concat(*columns).isNotNull()
        return F.max(F.when(is_complete, F.struct("fetched_at", "seq", *columns)))

    records = extract_typed_attributes(
        typed_records, reference_year, ["seq", "fetched_at"]
    ).join(assign_clusters(typed_records), "seq")
    latest_location = latest_non_null("city", "country")
    return records.groupBy("cluster_id").agg(
        F.count("*").alias("record_count"),
        latest_location["city"].alias("city"),
        latest_location["country"].alias("country"),
        latest_non_null("age_group")["age_group"].alias("age_group"),
        latest_non_null("email_provider")["email_provider"].alias("email_provider"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
