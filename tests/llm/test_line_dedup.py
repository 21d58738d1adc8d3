"""Tests for line deduplication against pure-Python and SQL reference implementations."""

from collections import defaultdict
from random import Random

from maskline.llm import queries, queries_sql
from maskline.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    fetch_sql_rows,
    drop_null_ids,
)

BOILERPLATE_LINE = "Every word of this notice is repeated in many documents."


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(doc_ids_by_line[normalize(line)]) < 5
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


def test_deduplicated_texts_match_python_reference(spark, as_on_a_cluster):
    rng = Random(1)
    line_pool = [generate_text(seed, 12) for seed in range(40)] + [
        "",
        "x" * 39,
        "y" * 40,
        "😀" * 39,
        "É" * 40,
        "é" * 40,
    ]
    line_pool += [
        BOILERPLATE_LINE,
        BOILERPLATE_LINE.upper(),
        f"\t {BOILERPLATE_LINE}\r",
        f" {BOILERPLATE_LINE}",
    ] * 15
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.choice([1, 3, 8]))))
        for doc_id in range(120)
    ]
    rows += [
        (-9, "\n".join(rng.choices(line_pool, k=200))),
        (7, BOILERPLATE_LINE),
        rows[3],
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    assert deduped_df.schema.names == docs_df.schema.names
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sorted(
        reference_line_dedup(drop_null_ids(rows))
    )


def test_frequency_threshold_counts_distinct_documents(spark):
    repeated_text = "\n".join([BOILERPLATE_LINE] * 50)
    assert build_keep_bitmaps(
        documents(spark, [(doc_id, repeated_text) for doc_id in (1, 2, 3, 4, 4)])
    ).isEmpty()


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    long_text = "\n".join([*["short"] * 191, BOILERPLATE_LINE, "end"])
    bitmaps_df = build_keep_bitmaps(
        documents(
            spark,
            [(0, long_text), *((doc_id, BOILERPLATE_LINE) for doc_id in range(1, 5))],
        )
    )
    expected = [
        (0, 1, [(2, 2**63 - 1)]),
        *((doc_id, 1, [(0, ~1)]) for doc_id in (1, 2, 3)),
    ]
    assert collect_sorted_rows(bitmaps_df, "doc_id", "n_dropped", "keep") == expected


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))) == []
    )


def test_query_matches_reference_sql_with_one_range_shuffle_and_no_python_udfs(
    spark, medium_dir
):
    result_df = queries.deduplicated_lines(spark, medium_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("rangepartitioning(key_high") == 1
        and "hashpartitioning(key_high" not in plan
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert collect_sorted_rows(result_df) == fetch_sql_rows(
        queries_sql.DEDUPLICATED_LINES, medium_dir
    )
