"""The pipeline on a corpus with planted faults. Its insults and questions are made up for the tests."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from maskline.sources.scratch import materialize_as_parquet
from tests.builders import make_arrow_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, drop_null_ids
from tests.llm.test_toxicity import generate_toxic_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(900, 30)
NOTICE = "Every word of this notice is repeated in many documents."

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 250)]
TOXIC_DOCS = [(doc_id, generate_toxic_text(doc_id)) for doc_id in range(250, 300)]
BOILERPLATE_DOCS = [
    (doc_id, f"{NOTICE}\n{generate_text(doc_id, 60)}") for doc_id in range(300, 306)
]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1]), (401, f"{CLEAN_DOCS[1][1]} and more")]
CONTAMINATED_DOCS = [(500, f"{generate_text(500, 60)} {QUESTION}")]
ROWS = [
    (doc_id, text, None, None, len(text))
    for doc_id, text in [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *BOILERPLATE_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    ]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[10:]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[10:]
    ]
    pq.write_table(
        make_arrow_table(ROWS, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    docs_df, expected = documents(
        spark, [*ROWS, *EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    ), drop_null_ids([row[:2] for row in ROWS] + EDGE_CASE_ROWS)
    changes_by_stage = {
        "toxicity": (TOXIC_DOCS, []),
        "line_dedup": (
            BOILERPLATE_DOCS[:-1],
            [
                (doc_id, generate_text(doc_id, 60))
                for doc_id, _ in BOILERPLATE_DOCS[:-1]
            ],
        ),
        "jaccard_join": ([*DUPLICATE_DOCS, (-5, generate_text(-5, 30))], []),
        "decontamination": (CONTAMINATED_DOCS, []),
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        for row in changes_by_stage[name][0]:
            expected.remove(row)
        expected += changes_by_stage[name][1]
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df, "doc_id", "text") == sorted(expected), name
    assert docs_df.filter("n_chars <> length(text) OR score <> 'extra'").isEmpty()
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir).filter("start = 0")
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (doc_id,) for doc_id, _ in sorted(expected)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert (
        collect_sorted_rows(
            stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), data_dir)
        )
        == []
    )


def test_pipeline_packs_only_retained_documents(spark, data_dir, ids_of):
    retained_docs = [
        *CLEAN_DOCS,
        *((doc_id, generate_text(doc_id, 60)) for doc_id, _ in BOILERPLATE_DOCS[:-1]),
        BOILERPLATE_DOCS[-1],
    ]
    packed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "length"
    )
    assert packed_rows == [
        (doc_id, len(ids_of(text))) for doc_id, text in retained_docs
    ]
