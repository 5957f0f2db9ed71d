import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from curbcast.llm.bpe import Vocabulary, decode_ids, encode_texts
from curbcast.llm.jobs import RANKS, encode_documents
from curbcast.llm.tokenizing import vocabulary_path
from curbcast.llm.word_pattern import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_unicode_sample,
    collect_by_id,
    documents,
    generate_words,
    sample_texts,
)


def build_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    reference = build_reference_encoding(name)
    rng = random.Random(0)
    vocabulary_text = "\n".join(
        token.decode(errors="ignore") for token in reference.token_byte_values()
    )
    random_texts = [
        "".join(rng.choices("aab's  \n\t.,=-01é語😀 ", k=200)) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        vocabulary_text,
        build_unicode_sample(),
        *random_texts,
        " ".join(generate_words(0, 200_000)),
    ]
    vocabulary = Vocabulary(vocabulary_path(name))
    encoded_df = encode_texts(documents(spark, texts).coalesce(2), vocabulary)
    actual = collect_by_id(
        encoded_df.withColumn("decoded", decode_ids(F.col("ids"), vocabulary))
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        expected = reference.encode_ordinary(text)
        assert np.frombuffer(actual[doc_id].ids, "<u4").tolist() == expected
        assert (actual[doc_id].n_tokens, actual[doc_id].decoded) == (
            len(expected),
            text.encode(),
        )


def test_sample_document_digests_match_reference(spark, small_data):
    reference = build_reference_encoding(RANKS)
    actual = collect_by_id(encode_documents(spark, small_data))
    for (_, row), text in zip(
        sorted(actual.items()), sample_texts(spark, small_data), strict=True
    ):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_duplicate_rows_empty_input_and_invalid_ids(spark):
    vocabulary = Vocabulary(vocabulary_path(RANKS))
    docs_df = documents(spark, {None: "Hello"})
    assert [
        row.n_tokens
        for row in encode_texts(docs_df.union(docs_df), vocabulary).collect()
    ] == [1, 1]
    assert encode_texts(docs_df.limit(0), vocabulary).isEmpty()
    assert (
        docs_df.select(decode_ids(F.lit(None).cast("binary"), vocabulary)).first()[0]
        is None
    )
    with pytest.raises(PythonException):
        docs_df.select(decode_ids(F.lit(b"\xff" * 4), vocabulary)).collect()
