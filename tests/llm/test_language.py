import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from radiolog.llm import queries
from radiolog.llm.language import LanguageFilters
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table

SCHEMA = "doc_id long, text string, lang string"
# Enough synthetic languages that the filters' language bitmask needs more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(consonant + vowel for vowel in "aeiouyéö")
    for n, consonant in enumerate("bdfgkжλ日ñt")
}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled training documents, each with 10% of its words in the first language."""
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{random_text(rng, 180, syllables=syllables)} {random_text(rng, 20, syllables=SYLLABLES['l0'])}",
            lang,
        )
        for n, (lang, syllables) in enumerate(list(SYLLABLES.items()) * 20)
    ]
    return table(spark, [*rows, (None, None, "l3"), (None, "unlabelled", None)], SCHEMA)


@pytest.fixture(scope="module")
def filters(labelled):
    return LanguageFilters.learn(labelled)


def test_classifies_unseen_texts_despite_mixed_language_training_data(spark, filters):
    rng = random.Random(1)
    texts = [
        random_text(rng, 6, syllables=syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    result = filters.identify(documents(spark, texts)).collect()
    assert [row.lang_pred for row in result] == list(SYLLABLES)
    assert min(row.score for row in result) > 0.6


def test_prediction_uses_full_text(filters):
    rng = random.Random(2)
    text = f"{random_text(rng, 50_000, syllables=SYLLABLES['l1'])} {random_text(rng, 70_000, syllables=SYLLABLES['l9'])}"
    assert filters.decide(pa.array([text]))[0].to_pylist() == ["l9"]


def test_corrects_for_false_positives_in_saturated_filters(labelled):
    saturated_filters = LanguageFilters.learn(labelled, filter_bits=11)
    noise = "".join(random.Random(3).choices("chjmpqrsvwxz", k=20_000))
    assert saturated_filters.false_positive_rates.min() > 0.3
    assert saturated_filters.shares(pa.array([noise])).max() < 0.1


def test_large_filters_keep_rare_ngrams_with_low_false_positive_rate(spark):
    # A synthetic language of random letters with over a million n-grams, many of which occur only once.
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10_000)) for _ in range(70)
    ]
    model = LanguageFilters.learn(
        table(spark, [(n, text, "l0") for n, text in enumerate(texts)], SCHEMA)
    )
    assert model.shares(pa.array(texts)).min() == pytest.approx(1)
    assert model.false_positive_rates.max() < 0.04


def test_handles_edge_case_rows(spark, filters):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "́"), (None, "zzz")]
    result = filters.identify(
        table(spark, rows), keep=["doc_id", "text", "score"]
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
    assert (result[-1].lang_pred, result[-1].score) == ("l3", 0)


def test_empty_table(spark, filters):
    empty_df = table(spark, [], SCHEMA)
    assert filters.identify(empty_df).count() == 0
    assert LanguageFilters.learn(empty_df).identify(
        documents(spark, ["text"])
    ).collect() == [(0, "und", 0)]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs = spark.read.parquet(str(sample_tables / "sf0.01" / "documents.parquet"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs.withColumn(
        "lang", F.when(is_held_out, "??").otherwise(F.col("lang"))
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id")
    assert result.where(
        (F.col("held_out") != is_held_out) | (F.col("lang_pred") == "??")
    ).isEmpty()
    assert (
        result.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.97
    )
