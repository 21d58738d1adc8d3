"""Finding benchmark items in documents, also where their numbers, names and units have been changed.

Items and documents become templates, whose windows are joined by hash. Windows that line up form a passage. It counts
as the item if it is long enough and its slots are filled consistently: what the item repeats, the passage repeats.
Since a capitalized word may be a name or not, there are two readings of each text, and a match in either counts.

Rows without an id are left out, a null text counts as empty, and texts of any length are read whole. Other columns
may have any name, and an empty table gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    to_list_array,
    mix64,
    offsets_of,
    row_indices,
    make_span_hasher,
    spans,
    window_hashes,
)
from maskline.llm.bloom import BloomFilter
from maskline.llm.documents import Batches, map_batches, select_texts
from maskline.llm.templates import (
    NAME,
    NAME_OR_WORD,
    UNIT,
    WORD,
    TemplateVariants,
    Templates,
    spelling_keys,
    to_templates,
)
from maskline.sources.scratch import materialize_and_count, materialize_as_parquet

_WINDOWS_SCHEMA = "array<struct<position: bigint, key: bigint, kinds: array<tinyint>, values: array<bigint>>>"
_PLACEHOLDER_HASHES = mix64(np.append(np.arange(NAME_OR_WORD), NAME), seed=1)
# Windows belong to the same passage if at most this many tokens were inserted or deleted between them.
_MAX_DRIFT = 4
# A word adjacent to a passage can merge into its boundary slot, so short items do not require full coverage.
_SHORT_ITEM_MIN_COVERAGE = 0.8


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    Windows contain `window` tokens. A shorter item forms a single window, and items with fewer than `min_words`
    tokens are skipped as too generic. A window with fewer than `min_words` ordinary words matches on its exact
    values, or on its template after being expanded to that many words. An item with fewer words in total also
    matches on its full template if counting its units, or its units and unchanged names, reaches `min_words`.

    A passage must cover `min_tokens` of the item's tokens, or 80% of a short item. Among the slots linked by a
    repeated value, the consistent fraction must be at least `min_consistency`.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of matched items (`n_items`) for each row of `docs`.

    `item_id`, `matched_tokens` and `reparameterised` describe the longest match, with ties broken by smallest
    `item_id`; they are null, 0 and false for a clean document. `benchmark` must have `item_id` and `text` columns.
    Null and empty texts never match, duplicate items count once, and duplicate documents each get an output row.

    A Bloom filter prunes windows before the join, and documents with identical candidate windows are evaluated
    once, so neither the corpus nor a widely copied item causes a large shuffle.
    """
    spelling_filter, benchmark_windows = _build_benchmark_index(benchmark, config)
    num_windows, widths = benchmark_windows.agg(
        F.count("*"), F.collect_set(F.size("kinds"))
    ).first()
    window_filter, widths = BloomFilter.of(benchmark_windows, num_windows), widths or [
        config.window
    ]

    def extract_candidate_windows(batches: Batches) -> Batches:
        for batch in batches:
            variants = enumerate(to_templates(batch["text"], spelling_filter))
            hits = [
                _extract_windows(templates, variant, widths, config, window_filter)
                for variant, templates in variants
            ]
            yield pa.record_batch(
                [batch["doc_id"], *hits], names=["doc_id", *TemplateVariants._fields]
            )

    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{variant} {_WINDOWS_SCHEMA}" for variant in TemplateVariants._fields),
        ]
    )
    scanned_docs = map_batches(
        select_texts(docs), extract_candidate_windows, schema
    ).select("doc_id", F.concat(*TemplateVariants._fields).alias("windows"))
    # Key documents without candidate windows by `doc_id` to avoid skewing them into a single partition.
    has_hits = F.size("windows") > 0
    dedup_key = F.when(has_hits, F.md5(F.to_json("windows"))).otherwise(
        F.col("doc_id").cast("string")
    )
    scanned_docs = materialize_as_parquet(scanned_docs.withColumn("case", dedup_key))
    candidate_windows = (
        scanned_docs.filter(has_hits)
        .select("case", "windows")
        .distinct()
        .select("case", F.inline("windows"))
    )
    match_summary = materialize_as_parquet(
        _summarize_contamination(
            _match_passages(candidate_windows, benchmark_windows), config
        )
    )
    return scanned_docs.join(match_summary, "case", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def _build_benchmark_index(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[BloomFilter, DataFrame]:
    """Return a Bloom filter of the benchmark's word spellings and a DataFrame of its template windows."""
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    items = benchmark.select("item_id", text).dropna(subset=["text"]).distinct()

    def extract_spelling_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"key": spelling_keys(batch["text"]).view(np.int64)})

    spelling_filter = BloomFilter.of(
        *materialize_and_count(
            map_batches(items, extract_spelling_keys, "key bigint"), F.lit(True)
        )
    )

    def extract_item_windows(batches: Batches) -> Batches:
        for batch in batches:
            for variant, templates in enumerate(
                to_templates(batch["text"], spelling_filter)
            ):
                windows = _extract_windows(
                    templates, variant, _get_window_widths(templates, config), config
                )
                token_counts = np.diff(templates.offsets)
                yield pa.record_batch(
                    [
                        batch["item_id"],
                        batch["item"],
                        np.full_like(token_counts, variant),
                        token_counts,
                        windows,
                    ],
                    names=["item_id", "item", "reading", "item_tokens", "windows"],
                )

    schema = f"item_id {items.dtypes[0][1]}, item bigint, reading bigint, item_tokens bigint, windows {_WINDOWS_SCHEMA}"
    windows = map_batches(
        items.withColumn("item", F.xxhash64("item_id", "text")),
        extract_item_windows,
        schema,
    )
    return spelling_filter, materialize_as_parquet(
        windows.select("item_id", "item", "reading", "item_tokens", F.inline("windows"))
    )


def _get_window_widths(items: Templates, config: MatchConfig) -> set[int]:
    """Return the configured window width and the lengths of items with too few tokens or words for a regular window."""
    token_counts = np.diff(items.offsets)
    word_counts = np.diff(offsets_of(items.kinds == WORD)[items.offsets])
    needs_full_match = (token_counts >= config.min_words) & (
        (token_counts < config.window) | (word_counts < config.min_words)
    )
    return {config.window, *token_counts[needs_full_match].tolist()}


def _iter_window_keys(
    templates: Templates, widths, config: MatchConfig
) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
    """For each matching strategy, yield window starts, width, join keys and whether windows must span a full item."""
    kinds, values, offsets = templates
    is_word = kinds == WORD
    is_name = (kinds == NAME) | (kinds == NAME_OR_WORD)
    tokens = np.where(is_word, values, _PLACEHOLDER_HASHES[kinds])
    remaining_tokens = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(kinds))
    words_before, names_before, units_before = map(
        offsets_of, (is_word, is_name, kinds == UNIT)
    )
    hash_template = make_span_hasher(tokens)
    hash_with_names = make_span_hasher(np.where(is_name, values, tokens))
    # Start positions of slot-heavy windows (those with too few words). This set only shrinks as the width grows.
    slot_heavy_starts = np.arange(len(kinds))
    for width in sorted(widths):
        slot_heavy_starts = slot_heavy_starts[
            remaining_tokens[slot_heavy_starts] >= width
        ]
        slot_heavy_starts = slot_heavy_starts[
            words_before[slot_heavy_starts + width] - words_before[slot_heavy_starts]
            < config.min_words
        ]
        ends = slot_heavy_starts + width
        word_counts, name_counts, unit_counts = (
            prefix_sums[ends] - prefix_sums[slot_heavy_starts]
            for prefix_sums in (words_before, names_before, units_before)
        )
        if width <= config.window:
            keys = window_hashes(tokens, width)
            starts = np.flatnonzero(remaining_tokens >= width)
            keys[slot_heavy_starts] = window_hashes(values, width)[slot_heavy_starts]
            yield starts, width, keys[starts], width < config.window
        for hash_spans, literal_counts in (
            (hash_template, word_counts),
            (hash_with_names, np.where(name_counts > 0, word_counts + name_counts, 0)),
        ):
            starts = slot_heavy_starts[
                (literal_counts > 0)
                & (literal_counts + unit_counts >= config.min_words)
            ]
            yield starts, width, hash_spans(starts, starts + width), True
        if width == config.window:
            for starts, first_indices, last_indices in _expand_windows(
                templates, slot_heavy_starts, words_before, config
            ):
                yield starts, width, hash_template(
                    first_indices, last_indices + 1
                ) + mix64(starts - first_indices), False


def _expand_windows(
    templates: Templates,
    starts: np.ndarray,
    words_before: np.ndarray,
    config: MatchConfig,
) -> Iterator[tuple]:
    """Yield window starts with the first and last token index of each minimal enclosing span of `min_words` words.

    A passage may end on either side of a window, so every left/right split of the missing words is tried.
    """
    kinds, _, offsets = templates
    ends = starts + config.window
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    # Word indices are 1-based here. The sentinels place out-of-range words outside every text.
    word_positions = np.concatenate([[-1], np.flatnonzero(kinds == WORD), [len(kinds)]])
    for left in range(config.min_words + 1):
        right = config.min_words - (words_before[ends] - words_before[starts]) - left
        first_indices = (
            word_positions.take(words_before[starts] + 1 - left, mode="clip")
            if left
            else starts
        )
        last_indices = np.where(
            right > 0,
            word_positions.take(words_before[ends] + right, mode="clip"),
            ends - 1,
        )
        is_valid = (
            (right >= 0)
            & (first_indices >= offsets[text_indices])
            & (last_indices < offsets[text_indices + 1])
        )
        yield starts[is_valid], first_indices[is_valid], last_indices[is_valid]


def _extract_windows(
    templates: Templates,
    variant: int,
    widths,
    config: MatchConfig,
    window_filter: BloomFilter | None = None,
) -> pa.ListArray:
    """Extract each item's windows or, given `window_filter`, each document's windows that pass the filter.

    Positions are relative to the first window extracted from each text.
    """
    kinds, values, offsets = templates
    text_sizes = np.diff(offsets)[row_indices(offsets)]
    windows = []
    for starts, width, keys, needs_full_match in _iter_window_keys(
        templates, widths, config
    ):
        keys = mix64(keys, seed=variant)
        mask = (
            (text_sizes[starts] == width) | (not needs_full_match)
            if window_filter is None
            else window_filter.may_hold(keys)
        )
        windows.append(
            [starts[mask], np.full(mask.sum(), width), keys[mask].view(np.int64)]
        )
    windows = np.concatenate(windows, axis=1)
    starts, sizes, keys = windows[:, np.argsort(windows[0], kind="stable")]

    text_offsets = np.searchsorted(starts, offsets)
    window_offsets = offsets_of(sizes)
    token_indices = spans(starts, sizes)
    positions = starts - starts[np.repeat(text_offsets[:-1], np.diff(text_offsets))]
    fields = [
        positions,
        keys,
        to_list_array(kinds[token_indices], window_offsets),
        to_list_array(values[token_indices].view(np.int64), window_offsets),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["position", "key", "kinds", "values"]),
        text_offsets,
    )


def _match_passages(
    candidate_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Return matched item tokens per `case`, `item` and `passage`: `kind`, `value` and the document value (`found`)."""
    hits = candidate_windows.select(
        "case",
        "key",
        F.col("position").alias("found_at"),
        F.col("values").alias("found"),
    )
    pairs = hits.join(benchmark_windows, "key").withColumn(
        "shift", F.col("found_at") - F.col("position")
    )
    window_spec = Window.partitionBy("case", "item").orderBy("reading", "shift")
    drift, variant_diff = (
        F.col(name) - F.lag(name).over(window_spec) for name in ("shift", "reading")
    )
    pairs = pairs.withColumn("jumps", (drift > _MAX_DRIFT) | (variant_diff > 0))
    pairs = pairs.withColumn("passage", F.count_if("jumps").over(window_spec))
    tokens = pairs.select("*", F.posexplode("kinds").alias("step", "kind")).select(
        *("case", "item", "passage", "item_id", "reading", "item_tokens", "kind"),
        (F.col("position") + F.col("step")).alias("at"),
        F.get("values", "step").alias("value"),
        F.get("found", "step").alias("found"),
    )
    # In a repetitive template, an item token can align with several document tokens. Prefer an exact match.
    matched_value = F.when(
        F.bool_or(F.col("found") == F.col("value")), F.col("value")
    ).otherwise(F.min("found"))
    return tokens.groupBy(*tokens.drop("found").columns).agg(
        matched_value.alias("found")
    )


def _summarize_contamination(tokens: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the number of matched items and the longest match for each contaminated `case`.

    A slot is consistent if all slots with the same item value map to the same document value and, for a name, no
    other name maps to that value. Slots at item boundaries are not checked, because adjacent words can merge into
    them. Unchanged names that may be ordinary words are also skipped. Each item uses its first matching variant.
    """
    is_interior = F.col("at").between(1, F.col("item_tokens") - 2)
    may_be_word = F.col("kind") == NAME_OR_WORD
    tokens = tokens.withColumn(
        "is_evidence", ~may_be_word | (F.col("found") != F.col("value"))
    )
    tokens = tokens.withColumn(
        "kind",
        F.when(~is_interior, WORD).when(may_be_word, NAME).otherwise(F.col("kind")),
    )
    pair_count, item_value_count, doc_value_count = (
        F.count("*").over(
            Window.partitionBy("case", "item", "passage", "kind", *columns)
        )
        for columns in (["value", "found"], ["value"], ["found"])
    )
    is_slot = F.col("kind") != WORD
    linked_slot_count = F.when(
        F.col("kind") == NAME, F.greatest(item_value_count, doc_value_count)
    ).otherwise(item_value_count)
    checked_tokens = tokens.withColumn(
        "consistent",
        F.when(
            is_slot & F.col("is_evidence") & (linked_slot_count > 1),
            pair_count == linked_slot_count,
        ),
    )
    passages = checked_tokens.groupBy(
        "case", "item", "passage", "item_id", "reading", "item_tokens"
    ).agg(
        F.count("*").alias("matched_tokens"),
        (
            F.count_if("consistent") >= config.min_consistency * F.count("consistent")
        ).alias("holds"),
        F.bool_or(is_slot & (F.col("found") != F.col("value"))).alias(
            "reparameterised"
        ),
    )
    required_tokens = F.least(
        F.lit(config.min_tokens), _SHORT_ITEM_MIN_COVERAGE * F.col("item_tokens")
    )
    matches = passages.filter(
        F.col("holds") & (F.col("matched_tokens") >= required_tokens)
    )
    matches = matches.withColumn(
        "first_reading", F.min("reading").over(Window.partitionBy("case", "item"))
    )
    matches = matches.filter(F.col("reading") == F.col("first_reading"))
    longest_match = F.min(
        F.struct(
            -F.col("matched_tokens"), "item_id", "reparameterised", "matched_tokens"
        )
    ).alias("longest")
    return (
        matches.groupBy("case")
        .agg(F.size(F.collect_set("item")).cast("long").alias("n_items"), longest_match)
        .select(
            "case",
            "n_items",
            "longest.item_id",
            "longest.matched_tokens",
            "longest.reparameterised",
        )
    )
