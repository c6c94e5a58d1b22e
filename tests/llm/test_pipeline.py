"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skytally.llm.queries import END_ID, TOKENIZER_FILE, tokenizer_file
from tests.helpers import collect_rows
from tests.llm.corpora import make_documents, random_words, with_clashing_columns


def random_text(seed, n_words=60):
    return " ".join(random_words(seed, n_words))


QUESTION = random_text(-1000, 15)
SHARED = random_text(-2000, 55)
CLEAN_TEXTS = {doc_id: random_text(doc_id) for doc_id in range(100)} | {
    100: None,
    101: "",
    102: f"{random_text(102)} {SHARED}",
}
# Maps doc_id to (input text, expected output text); None means the document is dropped.
INJECTED_DOCUMENTS = {
    **{doc_id: (f"{random_text(doc_id)} snarg", None) for doc_id in range(200, 240)},
    300: (CLEAN_TEXTS[1].upper() + " more", None),
    301: (f"{random_text(301)} {SHARED} end", f"{random_text(301)} end"),
    302: (SHARED, None),
    303: (f"{random_text(303)} {QUESTION}. end", f"{random_text(303)} end"),
    304: (QUESTION, None),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | {
        doc_id: text for doc_id, (text, _) in INJECTED_DOCUMENTS.items()
    }
    labelled_ids = [*range(80), *range(200, 230)]
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id >= 200) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_removes_injected_content_and_preserves_clean_documents(spark, folder):
    packed_rows = collect_rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    expected_texts = CLEAN_TEXTS | {
        doc_id: text for doc_id, (_, text) in INJECTED_DOCUMENTS.items() if text
    }
    assert sorted(
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in packed_rows
    ) == [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
        for doc_id, text in expected_texts.items()
    ]


def test_stages_preserve_schema_and_handle_edge_cases_and_empty_input(spark, folder):
    texts = [
        None,
        random_text(1),
        random_text(1),
        f"{random_text(2)} {QUESTION}",
        random_text(3),
    ]
    docs = make_documents(
        spark, texts, [0, 1, 1, 2, None], n_chars=pa.array([None, 7, 7, 7, 7])
    )
    docs = with_clashing_columns(
        docs, "score", "predicted", "n_words", "spans", "others", "kept"
    )
    result_df = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, result_df, folder).checkpoint()
        assert result_df.dtypes == docs.dtypes, name
    expected = {(0, None), (1, 7), (2, len(random_text(2)) + 1), (None, 7)}
    assert sorted(collect_rows(result_df, "doc_id", "n_chars"), key=str) == sorted(
        expected, key=str
    )
    assert all(
        stage(spark, docs.limit(0), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
