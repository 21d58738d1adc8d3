"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory containing the auxiliary tables
`labels` and `benchmark`. Every stage except the last preserves the input columns. Rows with a null `doc_id` are
dropped up front, null text is treated as empty, and rejecting one row drops every row with the same `doc_id`.
Text is never truncated, extra columns may be nullable and have any name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.llm.decontamination import find_contamination
from maskline.llm.documents import exclude_documents
from maskline.llm.jaccard_join import drop_near_duplicates
from maskline.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from maskline.llm.packing import assemble_sequences, pack_documents
from maskline.llm.queries import read_corpus_table, load_default_vocabulary
from maskline.llm.toxicity import score_toxicity, train_toxicity
from maskline.session import build_session
from maskline.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    scores = score_toxicity(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return exclude_documents(docs, scores.filter(F.col("predicted") == 1))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by five or more documents and update `n_chars`. No documents are dropped."""
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, as it is or with other numbers, names and units."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the document chunks with their ids and positions."""
    return pack_documents(docs, load_default_vocabulary())


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents`. Each result is written below `spark.checkpoint.dir` and reread."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data)).write.parquet(
        arguments.output
    )
