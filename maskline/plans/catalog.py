"""Publish the masked table to the catalog so it can be queried with SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.functions.counts import total
from maskline.operators.reshaping import unpivot_fields, create_label_rows
from maskline.schemas import MASK, PERSON_COLUMNS, PERSONS_SCHEMA
from maskline.sources.files import SharedPath
from maskline.sources.scratch import delete_owned_folder, allocate_owned_folder


def publish_table(persons: DataFrame, table_name: str, location: str) -> None:
    """Overwrite the Parquet table `table_name` with `persons`, creating the table if it does not exist.

    Data is written to a new folder under `location` before the table location is switched, so an interrupted
    refresh leaves the previous data readable. The previous folder is deleted only if this run wrote it.
    """
    spark = persons.sparkSession
    new_location = allocate_owned_folder(
        SharedPath(spark, location).full_name(), "edition"
    )
    persons.select("id", *PERSON_COLUMNS).write.parquet(new_location)
    sql_params = {"name": table_name, "edition": new_location}
    if not spark.catalog.tableExists(table_name):
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({PERSONS_SCHEMA}) USING parquet LOCATION :edition",
            sql_params,
        )
        return
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", sql_params)
    previous_location = details.filter(F.col("col_name") == "Location").first()[
        "data_type"
    ]
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :edition", sql_params)
    spark.catalog.refreshTable(table_name)
    delete_owned_folder(spark, previous_location)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position and type, with exact row, null, masked and distinct counts."""
    value, column_names = F.col("value"), df.columns
    unpivoted = unpivot_fields(
        df, {name: F.col(name).cast("string") for name in column_names}
    )
    field_labels = create_label_rows(df.sparkSession, "field", column_names)
    counts = (
        unpivoted.groupBy("field", "value")
        .count()
        .unionByName(field_labels, allowMissingColumns=True)
    )
    position = F.array_position(F.lit(column_names), F.col("field")).cast("int")
    return counts.groupBy(
        F.lower("field").alias("column_name"),
        position.alias("column_position"),
        F.element_at(F.lit([dtype for _, dtype in df.dtypes]), position).alias(
            "data_type"
        ),
    ).agg(
        total("count").alias("row_count"),
        total("count", value.isNull()).alias("null_count"),
        total("count", value == MASK).alias("masked_count"),
        F.count(value).alias("distinct_count"),
    )
