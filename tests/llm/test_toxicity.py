import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radiolog.llm import queries, toxicity
from radiolog.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table

# Synthetic insults, plus misspelled variants that do not appear in the training data.
INSULTS = ["grubwitted", "fuzzbrained", "dipthwack"]
MISSPELLED_INSULTS = ["grubwittted", "fuzbrained", "dipthwacks"]


def labels(spark, rows):
    return table(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    train_labels = [int(n % 8 == 0) for n in range(800)]
    texts = [
        f"{random_text(rng, rng.randint(10, 60))} {rng.choice(INSULTS) * label}"
        for label in train_labels
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (5000, 1), (800, 0)]
    return ToxicityModel.learn(
        documents(spark, [*texts, None]),
        labels(spark, [*enumerate(train_labels), *edge_case_labels]),
    )


def test_detects_unseen_misspellings_without_flagging_clean_texts(model):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 20)} {word.upper()}!"
        for word in (INSULTS + MISSPELLED_INSULTS) * 10
    ]
    assert model.probabilities(pa.array(toxic_texts)).min() > 0.3
    assert (
        model.probabilities(pa.array([random_text(rng, 20) for _ in range(100)])).max()
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = random_text(random.Random(2), 100_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([clean_text, clean_text + " dipthwack" * 5000])
    )
    assert clean_score < 0.3 < toxic_score


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "dipthwack")]
    result = model.score(table(spark, rows), keep=["doc_id", "score"]).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert result[0].score == result[1].score < 0.3 < result[-1].score


@pytest.mark.parametrize(("rows", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, rows, expected
):
    docs = documents(spark, ["some text"])
    trained_model = ToxicityModel.learn(docs, labels(spark, rows))
    assert trained_model.score(docs).first().score == pytest.approx(expected, abs=1e-5)
    assert trained_model.score(documents(spark, [])).count() == 0


def test_stratified_sample_respects_size_limit(spark):
    docs = documents(spark, [f"{n:0100d}" for n in range(2000)]).select(
        "doc_id", "text"
    )
    sample, class_sizes = toxicity._stratified_sample(
        docs, docs.selectExpr("doc_id", "int(doc_id < 300) AS label"), 20_000
    )
    assert class_sizes.tolist() == [1700, 300]
    assert 180 <= len(sample) <= 200


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels_df = spark.read.parquet(str(sample_tables / "sf0.1" / "labels.parquet"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        sample_tables / "sf0.1" / "documents.parquet"
    )

    result = (
        queries.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in result)
    assert true_positives > 0.9 * max(
        sum(row.toxic for row in result), sum(row.predicted for row in result)
    )
