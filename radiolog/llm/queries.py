"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm import contamination
from radiolog.llm.byte_pairs import encode_texts
from radiolog.llm.chunks import vocabulary_file
from radiolog.llm.context_mixing import ContextMixer
from radiolog.llm.jaccard import JaccardJoin
from radiolog.llm.language import LanguageFilters
from radiolog.llm.repeats import remove_repeats
from radiolog.llm.secret_scan import BASE_RULES, SecretLedger
from radiolog.llm.token_files import write_token_files
from radiolog.llm.toxicity import ToxicityModel
from radiolog.llm.unigram import UnigramModel
from radiolog.llm.vector_duplicates import near_duplicate_vectors
from radiolog.plans.scratch import create_scratch_dir
from radiolog.sources.tables import table_location

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(str(table_location(spark, data_dir, table_name)))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, read them back and return per-document checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = str(create_scratch_dir(spark, "tokens"))
    files = write_token_files(
        docs, output_dir, vocabulary_file(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return files.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on three of four folds."""
    docs = _with_held_out(read_corpus_table(spark, data_dir, "documents"), n_folds=4)
    return LanguageFilters.learn(docs.where("NOT held_out")).identify(
        docs, keep=["doc_id", "held_out"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity probability with a model trained on three of four label folds."""
    docs = _with_held_out(read_corpus_table(spark, data_dir, "documents"), n_folds=4)
    labels = _with_held_out(read_corpus_table(spark, data_dir, "labels"), n_folds=4)
    return ToxicityModel.learn(docs, labels.where("NOT held_out")).score(
        docs, keep=["doc_id", "held_out"]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = contamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.flag_contaminated_docs(docs, leaks)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster at a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, vocabulary_file(RANKS_FILE, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and a unigram baseline."""
    docs = _with_held_out(read_corpus_table(spark, data_dir, "documents"), n_folds=7)
    docs = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    train_docs = docs.where("NOT held_out")
    join_keys = ["doc_id", "row_hash"]
    baseline = UnigramModel.learn(train_docs)
    baseline_scores = baseline.score(docs, keep=[*join_keys, "held_out"])
    scores = (
        ContextMixer.learn(train_docs)
        .score(docs, keep=join_keys)
        .dropDuplicates(join_keys)
    )
    return baseline_scores.join(scores, join_keys).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find credentials in every document. With a persistent `ledger_dir`, only new texts are scanned."""
    ledger = SecretLedger(spark, ledger_dir or create_scratch_dir(spark, "ledger"))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def _with_held_out(df: DataFrame, n_folds: int) -> DataFrame:
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return df.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
