import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from curbcast.llm.jobs import TOKENIZER, read_corpus
from curbcast.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_words
from tests.support import write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, kept STRING, n_chars BIGINT"
)


def write_documents(data_dir, texts) -> str:
    rows = [
        (doc_id, text, None, "clash", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    write_parquet(data_dir / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_words(0, 200)
    unique = generate_words(1, 80)
    letter = generate_words(2, 60)
    book = generate_words(3, 5000)
    # The email address is synthetic.
    texts = [
        original,
        replace_words(original, [90]),
        original[:60] + unique,
        [*letter, "a@example.org"],
        book,
    ]
    packed_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, [*map(" ".join, texts), *EDGE_CASE_TEXTS])
    )
    token_ids_by_doc = {}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(str(vocabulary_path(TOKENIZER))).decode
    actual = {
        doc_id: decode(token_ids[:-1]).split()
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert actual == {0: original, 2: unique, 3: [*letter, "[EMAIL]"], 4: book}


def test_recomputes_n_chars_after_masking(spark, tmp_path):
    # The email address is synthetic.
    data_dir = write_documents(tmp_path, ["to someone@example.org", None])
    masked_df = corpus_pipeline.mask_personal_data(
        spark, read_corpus(spark, data_dir), data_dir
    )
    assert [row.n_chars for row in masked_df.orderBy("doc_id").collect()] == [
        len("to [EMAIL]"),
        None,
    ]


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    docs = read_corpus(spark, data_dir)
    *filtered_dfs, final_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
    assert final_df.isEmpty()
