"""Standalone validation job, for teams that fix or forward records before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.operators.validation import is_valid, validate
from maskline.sources.store import Store


def split_by_verdict(
    decoded: DataFrame, keep_cols: Sequence[str], location: str
) -> Store:
    """Write each unmasked `record`, with its `verdict` and `keep_cols`, to the `records` table.

    Records are partitioned into `outcome=valid` and `outcome=rejected` in a single pass.
    """
    outcome = F.when(is_valid(), "valid").otherwise("rejected").alias("outcome")
    store = Store(decoded.sparkSession, location)
    store.replace(
        "records",
        validate(decoded).select(*keep_cols, "record", "verdict", outcome),
        partition_by=["outcome"],
    )
    store.commit()
    return store
