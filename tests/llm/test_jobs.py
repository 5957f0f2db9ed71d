"""End-to-end tests that run the jobs on the sample tables through the CLI entry point."""

import numpy as np
import pandas as pd

from curbcast.llm.__main__ import main


def run(job: str, data_dir: str, output_dir) -> pd.DataFrame:
    main([job, data_dir, f"{output_dir}/out"])
    return pd.read_parquet(f"{output_dir}/out")


def test_search_embeddings_meets_recall_target(spark, medium_data, tmp_path):
    result_df = run("search_embeddings", medium_data, tmp_path).sort_values(
        ["query_id", "rank"]
    )
    embeddings_df = pd.read_parquet(f"{medium_data}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings_df["embedding"]).astype(float)
    ids = embeddings_df["vec_id"].to_numpy()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = ids[np.argsort(-scores[ids % 20 == 0])[:, :20]]
    actual = result_df["vec_id"].to_numpy().reshape(expected.shape)
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= 0.9


def test_only_first_duplicate_document_keeps_text(spark, small_data, tmp_path):
    docs_df = (
        pd.read_parquet(f"{small_data}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    result_df = (
        run("cut_repeated_passages", small_data, tmp_path)
        .set_index("doc_id")
        .sort_index()
    )
    is_long = docs_df["text"].str.split().str.len() >= 50
    assert result_df["has_repeats"][
        is_long & docs_df.duplicated("text", keep=False)
    ].all()
    assert set(result_df["text"][is_long & docs_df.duplicated("text")]) == {""}
    assert result_df["text"][~result_df["has_repeats"]].equals(
        docs_df["text"][~result_df["has_repeats"]]
    )
    assert (result_df["removed_chars"] + result_df["text"].str.len()).equals(
        docs_df["text"].str.len()
    )


def test_extract_pages_returns_text_and_length_per_page(spark, small_data, tmp_path):
    result_df = run("extract_pages", small_data, tmp_path)
    assert len(result_df) == len(pd.read_parquet(f"{small_data}/pages.parquet"))
    assert (
        result_df["n_chars"].equals(result_df["text"].str.len())
        and result_df["n_chars"].min() > 0
    )
