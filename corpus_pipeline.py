"""Corpus pipeline: language filtering, near-deduplication, decontamination, redaction, tokenization.

Each stage consumes the previous stage's output. All but the last return the `documents` columns.
Each output is materialized, so losing an executor only recomputes work from the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.byte_pairs import encode_texts
from radiolog.llm.chunks import vocabulary_file
from radiolog.llm.contamination import find_leaks, drop_contaminated_docs
from radiolog.llm.jaccard import JaccardJoin
from radiolog.llm.language import LanguageFilters
from radiolog.llm.queries import RANKS_FILE, read_corpus_table
from radiolog.llm.secret_scan import SecretLedger
from radiolog.llm.tasks import text_or_empty
from radiolog.plans.scratch import create_scratch_dir, staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages.

    Languages are learned from labeled documents. If there are none, any text with a letter is kept.
    """
    filters = LanguageFilters.learn(docs)
    if not filters.languages:
        return docs.select(DOCUMENT_COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    scored_docs = filters.identify(docs, keep=DOCUMENT_COLUMNS)
    return scored_docs.where(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null ids are dropped."""
    return JaccardJoin().deduplicate(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null texts and ids are kept."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_contaminated_docs(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    ledger = SecretLedger(spark, create_scratch_dir(spark, "ledger"))
    redacted = ledger.redact(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into `ids`, failing on a round-trip mismatch. Null text yields no tokens."""
    docs = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.sha2(text_or_empty("text"), 256).alias("sha256"),
    )
    encoded = encode_texts(
        docs,
        vocabulary_file(RANKS_FILE),
        keep=docs.drop("text").columns,
        with_decoded=True,
    )
    validated_ids = F.when(
        F.sha2("decoded", 256) == F.col("sha256"), F.col("ids")
    ).otherwise(
        F.raise_error(
            F.format_string(
                "the ids of document %s do not decode to its text", "doc_id"
            )
        )
    )
    return encoded.withColumn("ids", validated_ids).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
