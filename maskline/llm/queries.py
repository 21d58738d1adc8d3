"""Predefined queries that run each operator on the full tables of a data directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Queries that train a model exclude one fold of the
documents from training and flag it as `held_out` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.llm.decontamination import find_contamination
from maskline.llm.jaccard_join import find_near_duplicate_groups
from maskline.llm.language_id import identify_languages, train_language_id
from maskline.llm.language_model import score_documents, train_language_model
from maskline.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from maskline.llm.packing import pack_documents
from maskline.llm.quality import score_quality, train_quality
from maskline.llm.token_ids import Vocabulary
from maskline.llm.token_store import read_token_store, write_token_store
from maskline.llm.top_k import quantize, search_top_k
from maskline.llm.toxicity import score_toxicity, train_toxicity
from maskline.sources.scratch import allocate_scratch_folder
from maskline.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    with_line_counts = docs.select(
        "doc_id", "text", F.size(F.split(text, "\n")).cast("long").alias("n_lines")
    )
    deduplicated = apply_bitmaps(
        with_line_counts, build_keep_bitmaps(docs), count_as="n_dropped"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(score_toxicity(docs, model), held_out)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's position and a checksum of its token ids."""
    store_path = allocate_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir), store_path, load_default_vocabulary()
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), load_default_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds, and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    return _with_held_out_flag(
        score_documents(docs, train_language_model(docs.filter(~held_out))), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so `source` is used as the host and `lang` as the path."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    weights = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(
        score_quality(docs, weights, host=F.col("source"), path=F.col("lang")), held_out
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans, using a model trained on two of three folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_id(docs.filter(~held_out)))
    return _with_held_out_flag(
        predictions.withColumn("n_spans", F.size("spans")).drop("spans"), held_out
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, excluding the embedding itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )
