import pytest

import corpus_pipeline
from dealertally.sources.scratch import truncate_lineage
from tests.llm.rows import TextGenerator, table, collect_tuples, with_colliding_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_GENERATOR = TextGenerator(10)
NOTICE = TEXT_GENERATOR.text(12)
STORY = TEXT_GENERATOR.text(200)
ITEM = TEXT_GENERATOR.text(15)


def wrap_lines(text):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    )


TEXTS = {
    0: f"{NOTICE}\n{TEXT_GENERATOR.text(40)}",
    1: f"{TEXT_GENERATOR.text(40)}\n{NOTICE} again",
    2: NOTICE,
    3: STORY,
    4: wrap_lines(STORY),
    5: f"{TEXT_GENERATOR.text(30)} {ITEM} {TEXT_GENERATOR.text(30)}",
    6: None,
    7: "",
    8: "12 34",
    9: wrap_lines(TEXT_GENERATOR.text(20_000)),
    10: TEXT_GENERATOR.text(40),
    11: f"{NOTICE}\na remnant",
    None: TEXT_GENERATOR.text(40),
}


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rows = [
        (doc_id, text, "en", "src1", text and len(text) or None)
        for doc_id, text in TEXTS.items()
        if doc_id != 10
    ]
    docs = input_docs = with_colliding_columns(
        table(
            spark, DOCUMENTS_SCHEMA, [*rows, *[(10, TEXTS[10], None, None, None)] * 2]
        )
    )
    remaining_ids = [*TEXTS, 10]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(6, 7, 8), (2, 11), (4, 10), (5,)], strict=False
    ):
        docs = truncate_lineage(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_docs.dtypes, name
        assert collect_tuples(docs, "doc_id", "removed_lines") == sorted(
            ((doc_id, "theirs") for doc_id in remaining_ids), key=repr
        ), name

    first_line = TEXTS[1].partition("\n")[0]
    assert collect_tuples(docs.where("doc_id = 1"), "text", "n_chars") == [
        (first_line, len(first_line))
    ]
    mixed = collect_tuples(
        corpus_pipeline.mix(spark, docs, folder).where("doc_id = 10"),
        "domain",
        "lang",
        "epoch",
    )
    assert mixed == [("web", "en", epoch) for epoch in range(4)]


def test_intermediate_stages_preserve_rows_with_null_or_empty_text(spark, folder):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, None, None, None, None), (2, "", "en", "src1", 0)]
    )
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_tuples(stage(spark, docs, folder), "*") == collect_tuples(
            docs, "*"
        ), name


def test_pipeline_handles_empty_corpus(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
