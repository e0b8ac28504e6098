"""End-to-end pipeline tests on a corpus with a case for every stage. All texts and numbers are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from formbook.llm.queries import END_ID, PACKING_TOKENIZER
from formbook.llm.vocabularies import get_tokenizer_path
from formbook.sources.scratch import shared_folder
from tests.helpers import data_files
from tests.llm.helpers import random_text

ITEM = random_text(30, 100)
CARD = "4111111111111111"
CASES = [
    (1, "clean", random_text(200, 1)),
    (2, "copy", random_text(200, 1)),
    (3, "near copy", random_text(195, 1)),
    (4, "null", None),
    (5, "empty", ""),
    (6, "no letter", "123 456"),
    (0, "no learned language", "Это предложение написано по-русски."),
    (7, "leak", f"{random_text(50, 2)} {ITEM}"),
    (8, "personal", f"{random_text(50, 3)} {CARD} on 5 March 1990"),
    (9, "repeated", random_text(50, 4)),
    (9, "repeated", random_text(50, 4)),
    (10, "very long", random_text(40_000, 5)),
    (None, "no id or label", random_text(50, 6)),
]
CONFLICTING_COLUMNS = ("score", "kept", "leaks", "length")
TEXT_COLUMNS = dict.fromkeys(
    ["text", "lang", "source", *CONFLICTING_COLUMNS], pa.string()
)
SCHEMA = pa.schema({"doc_id": pa.int64(), **TEXT_COLUMNS, "n_chars": pa.int64()})


def write_corpus(corpus_dir, cases):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if doc_id else None}
        | dict.fromkeys(["source", *CONFLICTING_COLUMNS], case_name)
        for doc_id, case_name, text in cases
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return the input of each stage, followed by the final output, as pandas DataFrames."""
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, corpus_dir: stage_inputs.append(
            docs_df.toPandas()
        ) or stage(session, docs_df, corpus_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        packed_df = corpus_pipeline.run(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), CASES)
        )
    return [*stage_inputs, packed_df.toPandas()]


def test_each_filter_drops_expected_rows_and_preserves_columns(tables):
    dropped = [
        set(before.source) - set(after.source)
        for before, after in zip(tables, tables[1:5])
    ]
    assert dropped == [
        {"null", "empty", "no letter", "no learned language"},
        {"copy", "near copy"},
        {"leak"},
        set(),
    ]
    assert sorted(tables[4].source) == [
        "clean",
        "no id or label",
        "personal",
        "repeated",
        "very long",
    ]
    assert all(list(table) == SCHEMA.names for table in tables[:5])
    assert all(
        (tables[4][name] == tables[4].source).all() for name in CONFLICTING_COLUMNS
    )


def test_only_documents_with_pii_are_rewritten(tables):
    before, after = (table.set_index("source").sort_index() for table in tables[3:5])
    assert (
        list(after.index[after.text != before.text]) == ["personal"]
        and CARD not in after.text["personal"]
    )
    assert (after.n_chars == after.text.str.len()).all()


def test_packed_sequences_match_tokens_of_retained_documents(tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = [
        [*tokenizer.encode(text).ids, END_ID]
        for text in tables[4].sort_values("doc_id").text
    ]
    chunks_by_doc = tables[5].sort_values("start").groupby("doc_id", dropna=False)
    assert [
        np.frombuffer(b"".join(group.ids), "<u4").tolist() for _, group in chunks_by_doc
    ] == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stage_in_isolation_preserves_null_and_empty_texts(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(
        tmp_path, [(1, "null", None), (2, "empty", ""), (None, None, None)]
    )
    result_df = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    ).orderBy("doc_id")
    if name == "packing":
        assert [
            np.frombuffer(row.ids, "<u4").tolist() for row in result_df.collect()
        ] == [[END_ID]] * 3
    else:
        assert result_df.columns == SCHEMA.names and [
            row.text for row in result_df.collect()
        ] == [None, None, ""]


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    files_before = data_files(shared_folder(spark))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
    assert {
        path.parent.name.partition("-")[0]
        for path in data_files(shared_folder(spark)) - files_before
    } == {"packing"}
