import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from radiolog.llm import queries, repeats
from radiolog.llm.repeats import remove_repeats
from radiolog.llm.tasks import select_texts_with_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    random_words,
    load_sample_texts,
    table,
    words_of,
)


def reference_removal_masks(texts: list[str | None], window: int) -> list[list[bool]]:
    words = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(row[n : n + window]) for n in range(len(row) - window + 1)]
        for row in words
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    masks = [[False] * len(row) for row in words]
    for mask, ngrams in zip(masks, ngrams_by_doc, strict=True):
        for start in (n for n, ngram in enumerate(ngrams) if counts[ngram] > 1):
            mask[start : start + window] = [True] * window
    return masks


def apply_removal_mask(text: str | None, mask: list[bool]) -> str:
    return " ".join(
        word for word, removed in zip(words_of(text), mask, strict=True) if not removed
    )


def assert_equals_brute_force(spark, texts, window, **options):
    result = collect_by_id(remove_repeats(documents(spark, texts), window, **options))
    assert len(result) == len(texts)
    for doc_id, mask in enumerate(reference_removal_masks(texts, window)):
        boundaries = [
            n
            for n, (a, b) in enumerate(zip([False, *mask], [*mask, False], strict=True))
            if a != b
        ]
        spans = list(zip(boundaries[0::2], boundaries[1::2], strict=True))
        assert result[doc_id] == (
            doc_id,
            len(mask),
            sum(mask),
            spans,
            apply_removal_mask(texts[doc_id], mask),
        )


@pytest.mark.parametrize(
    ("window", "letters"),
    [(2, "abcdefghijklmnopqrstuvwxyzéß日"), (7, "abcd"), (15, "ab")],
)
def test_overlapping_repeats_from_small_alphabets_match_brute_force(
    spark, window, letters
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(letters, k=rng.randrange(8 * window))) for _ in range(150)
    ]
    assert_equals_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], window)


def test_removes_only_repeats_at_least_one_window_long(spark):
    rng = random.Random(0)
    texts = ["la " * 35, "li " * 36, "to and fro " * 500, random_text(rng, 150_000)]
    for length in (34, 35, 36, 90) * 10:
        passage = random_words(rng, length)
        texts += [f"one {' '.join(passage)} two", "\n\t".join(passage)]
    texts.append(" ".join(texts[3].split()[-40:]))
    assert_equals_brute_force(spark, texts, 35)


def make_skewed_corpus() -> list[str]:
    rng = random.Random(1)
    line = random_text(rng, 30)
    passage = random_text(rng, 60)
    factories = (
        lambda: passage,
        lambda: f"{random_text(rng, 6)} {line} {random_text(rng, 6)}",
        lambda: random_text(rng, 60),
    )
    return [make_text() for _ in range(3000) for make_text in factories]


def test_matches_brute_force_with_skewed_prefixes(spark):
    assert_equals_brute_force(spark, make_skewed_corpus(), 35, group_suffixes=500)


def test_skewed_prefixes_are_split_into_balanced_groups(spark):
    texts = select_texts_with_id(
        documents(spark, make_skewed_corpus()), "doc_id", "text"
    )
    router = repeats._Router.plan(texts, window=35, group_suffixes=500)
    _, doc_ids, *_ = next(
        router.parcels(pa.concat_batches(texts.toArrow().to_batches()))
    )
    sizes = doc_ids.value_lengths().to_numpy()
    assert sizes.max() < 2 * sizes.mean()


def test_duplicate_rows_count_as_repeats_and_null_ids_are_skipped(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x"), (None, "d e f"), (2, "d e f")]
    result = remove_repeats(table(spark, rows), window=2).select("doc_id", "text")
    assert sorted(result.collect()) == [(1, ""), (1, ""), (1, ""), (2, "d e f")]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_digests_match_reference_on_sample_data(spark, sample_tables):
    texts = load_sample_texts(sample_tables / "sf0.01")
    result = collect_by_id(
        queries.repeated_passages(spark, str(sample_tables / "sf0.01"))
    )
    for (doc_id, text), mask in zip(
        texts.items(), reference_removal_masks(list(texts.values()), 35), strict=True
    ):
        digest = hashlib.sha256(apply_removal_mask(text, mask).encode()).hexdigest()
        assert result[doc_id] == (doc_id, len(mask), sum(mask), digest)
