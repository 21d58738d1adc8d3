"""Removal of lines that many documents repeat, such as menus and licences, with built-in functions only.

`keep_bitmaps` decides which lines stay and moves only hashes. `apply_bitmaps` cuts the texts, whenever they are needed.

Rows without an id are left out, a null text counts as empty, and texts of any length are read whole. Other columns
may have any name, and an empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskline.llm.documents import select_texts
from maskline.operators.sizing import get_max_shuffle_partitions
from maskline.operators.skew import find_hot_keys, salt_bucket_count
from maskline.sources.scratch import materialize_as_parquet

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINES_PER_BITMAP_WORD = 64
# Two 64-bit hashes, since one alone would confuse some of a trillion lines.
_KEY_COLUMNS = ("key_high", "key_low")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """For each document that loses lines: `doc_id`, `text_hash`, `n_dropped` and the bitmap `keep`.

    Lines end at a line feed. A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case. A key of at least `min_length` code points that occurs in at least `min_documents` documents stays only in
    the one with the largest id, however often it occurs there.

    Line i stays if bit i mod 64 of `keep[i div 64]` is set. Words of all ones are left out of that map, and so are
    documents that would have no other word, such as those with a null or empty text. Rows that share an id count as
    one document, and each of their different texts gets its own bitmap.
    """
    occurrences = materialize_as_parquet(_extract_line_occurrences(docs, min_length))
    run = [*_KEY_COLUMNS, "slice"]
    first_to_last = F.desc("doc_id")
    ranges = _split_hot_keys(occurrences, min_documents).repartitionByRange(*run)
    streamed = ranges.sortWithinPartitions(*run, first_to_last, "position").withColumn(
        "nth_document",
        F.dense_rank().over(Window.partitionBy(*run).orderBy(first_to_last)),
    )
    counted = streamed.withColumn(
        "documents", F.max("nth_document").over(Window.partitionBy(*run))
    )
    dropped = counted.filter(
        (F.col("nth_document") > 1) & (F.col("documents") >= min_documents)
    ).dropna()

    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _LINES_PER_BITMAP_WORD
    )
    words = dropped.groupBy(
        "doc_id",
        "text_hash",
        F.floor(F.col("position") / _LINES_PER_BITMAP_WORD).alias("word"),
    )
    by_document = words.agg(F.bit_or(bit).alias("dropped")).groupBy(
        "doc_id", "text_hash"
    )
    return by_document.agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped"))))
        ).alias("keep"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Each row of `docs` that has an id, with only the kept lines in `text`; all other columns stay as they are.

    A null text stays null, and a text that loses every line becomes empty. `count_as` names a column for the number
    of dropped lines.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row"), _text_hash().alias("own_hash")
    )
    same_text = (F.col("row.doc_id") == F.col("doc_id")) & (
        F.col("own_hash") == F.col("text_hash")
    )
    text = F.col("row.text").cast("string")
    row = F.col("row").withField(
        "text",
        F.when(F.col("keep").isNull(), text).otherwise(
            _filter_lines(text, F.col("keep"))
        ),
    )
    if count_as:
        row = row.withField(count_as, F.coalesce("n_dropped", F.lit(0)))
    return (
        rows.join(bitmaps.hint("shuffle_hash"), same_text, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _filter_lines(text: Column, keep: Column) -> Column:
    """The lines of `text` whose bit is set. The bitmap is unpacked up to its last word; later lines all stay."""
    places = F.sequence(F.lit(0), F.lit(_LINES_PER_BITMAP_WORD - 1))
    words = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys(keep))),
        lambda at: F.try_element_at(keep, at),
    )
    bits = F.flatten(
        F.transform(
            words, lambda word: F.transform(places, lambda place: F.getbit(word, place))
        )
    )
    lines = F.zip_with(
        F.split(text, "\n"), bits, lambda line, bit: F.when(~bit.eqNullSafe(0), line)
    )
    return F.array_join(lines, "\n")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """The hashed key, document and `position` of every line that is long enough to be dropped."""
    texts = select_texts(docs, _text_hash().alias("text_hash"))
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        F.length("line") >= min_length
    )
    # `lower` is much faster than `translate`, but only right where there are no capitals beyond A-Z.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_KEY_COLUMNS)
    ]
    return stripped.withColumn("key", key).select(
        *hashes, "doc_id", "text_hash", "position"
    )


def _split_hot_keys(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Cut the occurrences of hot keys into slices that can be streamed apart.

    Every slice is given the key's first `min_documents` documents, as rows without a position. They are all that
    the decision depends on.
    """
    hot = find_hot_keys(
        occurrences, _KEY_COLUMNS, get_max_shuffle_partitions(occurrences)
    )
    slices = salt_bucket_count(hot, _KEY_COLUMNS)
    sliced = occurrences.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "position"), slices)
    )
    if not hot:
        return sliced
    nth_document = F.dense_rank().over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy(F.desc("doc_id"))
    )
    ranked = occurrences.filter(slices > 1).select(
        *_KEY_COLUMNS, "doc_id", nth_document.alias("nth")
    )
    leaders = ranked.filter(F.col("nth") <= min_documents).drop("nth").distinct()
    in_every_slice = leaders.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), slices - 1))
    )
    return sliced.unionByName(in_every_slice, allowMissingColumns=True)
