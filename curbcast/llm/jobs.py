"""Jobs that run each operator on its standard table in ``data_dir``, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.bpe import Vocabulary, decode_ids, encode_texts
from curbcast.llm.expressions import text_of
from curbcast.llm.main_text import extract_main_text, label_pages, train_extractor
from curbcast.llm.minhash import MinHashConfig, find_near_duplicates
from curbcast.llm.neighbours import find_nearest_neighbours
from curbcast.llm.packing import tokenize_and_split, pack_pieces
from curbcast.llm.passages import remove_passages, find_repeated_passages
from curbcast.llm.personal_data import PII_DETECTORS
from curbcast.llm.quality import evaluate_quality, compute_text_metrics
from curbcast.llm.sanitising import find_sensitive_spans
from curbcast.llm.tables import prepare_join_side
from curbcast.llm.token_counts import count_section_tokens, line_sections
from curbcast.llm.tokenizing import vocabulary_path
from curbcast.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

# End-of-document token id, appended to each document in a packed sequence.
END_ID = 0


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def count_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in each document's title and body lines; the counts sum to its total."""
    docs_df = read_corpus(spark, data_dir)
    return count_section_tokens(docs_df, line_sections(), vocabulary_path(TOKENIZER))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_and_split(
        read_corpus(spark, data_dir), vocabulary_path(TOKENIZER), END_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag which to keep."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), MinHashConfig(similarity=0.85)
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document.

    ``has_repeats`` is also true for the earlier document, which keeps the passage.
    """
    docs_df = read_corpus(spark, data_dir)
    passages_df = find_repeated_passages(docs_df)
    matched_ids_df = passages_df.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    with_length_df = docs_df.select(
        "doc_id", "text", F.length("text").alias("chars_before")
    )
    removed_chars = F.zeroifnull(F.col("chars_before") - F.length("text")).cast("long")
    return (
        remove_passages(with_length_df, passages_df)
        .join(
            prepare_join_side(matched_ids_df.withColumn("has_repeats", F.lit(True))),
            "doc_id",
            "left",
        )
        .fillna({"has_repeats": False})
        .select("doc_id", "has_repeats", removed_chars.alias("removed_chars"), "text")
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary(vocabulary_path(RANKS))
    return encode_texts(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a model trained on a sample of the same pages."""
    pages_df = read_corpus(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, train_extractor(label_pages(pages_df)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the metrics used by the base rules."""
    evaluated_df = evaluate_quality(read_corpus(spark, data_dir))
    metrics_df = evaluated_df.select(
        "doc_id", "kept", compute_text_metrics(text_of("text")).alias("measures")
    )
    base_failed = F.expr(
        "measures.n_words < 50 OR 2 * measures.n_repeat_words > measures.n_words"
    )
    return metrics_df.select(
        "doc_id", "measures.*", base_failed.alias("base_failed"), "kept"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII matches by kind and list all spans that sanitising would mask."""
    identifiers = F.col("identifiers")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def compare_by_kind(left: Column, right: Column) -> Column:
        return (left["kind"] > right["kind"]).cast("int") - (
            left["kind"] < right["kind"]
        ).cast("int")

    def count_identifiers(kind: str) -> Column:
        return F.size(F.filter(identifiers, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_sensitive_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_identifiers(detector.name).alias(f"n_{detector.name}")
            for detector in PII_DETECTORS
        ),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(
            F.concat(identifiers, F.array_sort("terms", compare_by_kind))
        ).alias("spans"),
    )
