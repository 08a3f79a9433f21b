import random

import pyarrow as pa
import pytest

import corpus_pipeline
from radiolog.llm.byte_pairs import BytePairCodec
from radiolog.llm.chunks import vocabulary_file
from radiolog.llm.queries import RANKS_FILE
from radiolog.plans.scratch import staged
from tests.faults import simulate_executor_loss
from tests.llm.corpus import collect_by_id, random_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    items = [(0, random_text(random.Random(0), 30)), (None, None)]
    table(spark, items, "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_despite_executor_loss(spark, data_dir):
    rng = random.Random(1)
    clean = {n: random_text(rng, 80) for n in range(20)} | {
        20: random_text(rng, 100_000)
    }
    unlabelled = {
        30: None,
        31: "",
        32: "123 !!!",
        33: "日本語のテキスト",
        34: random_text(rng, 80),
    }
    contaminated_text = f"{random_text(rng, 50)} {random_text(random.Random(0), 30)}"
    # The password is a dummy test value.
    dirty = {
        40: clean[0],
        41: clean[1] + " kalo",
        None: random_text(rng, 80),
        50: contaminated_text,
        60: "kalo password=madeupmadeup mine",
    }
    rows = [
        (n, text, "xx", None, None)
        for n, text in [*clean.items(), *dirty.items(), (2, clean[2])]
    ]
    docs = table(
        spark,
        rows + [(n, text, None, "web", 0) for n, text in unlabelled.items()],
        SCHEMA,
    )

    dropped_ids_by_stage = [{30, 31, 32, 33}, {40, 41, None}, {50}, set()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        result = stage(spark, docs, data_dir)
        simulate_executor_loss(spark)
        docs = staged(result)
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == input_ids - dropped_ids

    encoded = collect_by_id(corpus_pipeline.encode(spark, docs, data_dir))
    decoded = BytePairCodec.read(vocabulary_file(RANKS_FILE)).decode(
        pa.array([row.ids for row in encoded.values()])
    )
    expected = clean | {34: unlabelled[34], 60: "kalo [SECRET] mine"}
    assert (
        dict(zip(encoded, decoded.cast(pa.string()).to_pylist(), strict=True))
        == expected
    )


def test_empty_corpus(spark, data_dir):
    table(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
