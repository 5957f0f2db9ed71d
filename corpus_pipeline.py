"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.jobs import END_ID, TOKENIZER, read_corpus
from curbcast.llm.minhash import drop_near_duplicates
from curbcast.llm.packing import tokenize_and_split, pack_pieces
from curbcast.llm.passages import remove_passages, find_repeated_passages
from curbcast.llm.quality import drop_low_quality
from curbcast.llm.sanitising import sanitise
from curbcast.llm.tables import save
from curbcast.llm.tokenizing import vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 50 or more words from all but the first document they occur in."""
    return _update_char_counts(remove_passages(docs, find_repeated_passages(docs)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII) and terms that could reveal them."""
    return _update_char_counts(sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a training sequence."""
    return pack_pieces(tokenize_and_split(docs, vocabulary_path(TOKENIZER), END_ID))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each result before the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
