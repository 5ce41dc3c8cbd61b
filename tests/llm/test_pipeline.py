import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.llm.queries import load_multilingual_tokenizer
from footfall.llm.steps import releasing_results, materialise_result
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import local_path

# Fake credential, used only for testing.
SECRET = "password: hunter2-is-not-real"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a corpus of clean (0-119), corrupted (120-159) and near-duplicate (160-179) texts."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_prose(rng, 150) + (SECRET if i % 10 == 0 else "") for i in range(120)
    ]
    texts += [generate_prose(rng, 150).replace(" ", "### ") for _ in range(40)]
    texts += [f"{text} again" for text in texts[:20]]
    rows = [(i, text, "en", "b" if i % 5 < 2 else "a") for i, text in enumerate(texts)]
    pq.write_table(table(rows), corpus_dir / "documents.parquet")
    labels = {"doc_id": range(160), "quality": [int(i < 120) for i in range(160)]}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir), rows


def test_pipeline_applies_every_stage(spark, corpus):
    corpus_dir, rows = corpus
    result = corpus_pipeline.run(spark, corpus_dir).toArrow()
    doc_ids = result["doc_id"].to_pylist()
    texts = (
        load_multilingual_tokenizer()
        .decode(result["token_ids"].combine_chunks())
        .to_pylist()
    )
    assert (
        {i for i in range(120) if rows[i][3] == "b"} <= set(doc_ids) <= set(range(120))
    )
    assert texts == [rows[i][1].replace(SECRET, "<redacted>").encode() for i in doc_ids]
    assert Counter(rows[i][3] for i in doc_ids) == {"a": 40, "b": 80}


def test_releasing_results_deletes_only_results_materialised_in_scope(spark):
    with releasing_results(spark):
        scoped_file = materialise_result(spark.range(1)).inputFiles()[0]
        assert local_path(scoped_file).exists()
    unscoped_file = materialise_result(spark.range(1)).inputFiles()[0]
    assert local_path(unscoped_file).exists() and not local_path(scoped_file).exists()


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, generate_prose(random.Random(1), 150), None, None)] * 2,
]
# Add one large document (about 4 MB).
EDGE_CASE_ROWS += [(20, " ".join(f"word{n}" for n in range(400_000)))]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_schema(spark, corpus, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    *preprocessing_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in preprocessing_stages:
        input_df, docs_df = docs_df, materialise_result(
            stage(spark, docs_df, corpus[0])
        )
        assert docs_df.dtypes == input_df.dtypes
    doc_ids = {doc_id for (doc_id,) in docs_df.select("doc_id").collect()}
    assert not doc_ids & {0, 1, 2} and (20 in doc_ids) == bool(rows)
    assert encode(spark, docs_df, corpus[0]).count() == docs_df.count()
