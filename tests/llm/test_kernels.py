import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.llm.banding import tune_banding
from fleetsift.llm.kernels.hashing import (
    byte_ngram_hashes,
    mix64,
    sliding_window_argmin,
)
from fleetsift.llm.kernels.ragged import rebatch_by_key
from fleetsift.llm.kernels.sketches import band_hashes, fast_similarity_sketch, minhash
from fleetsift.llm.kernels.words import (
    build_shingle_sets,
    split_words,
    word_byte_offsets,
)
from tests.llm.corpora import lower, shingles, words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aB é\n\t\x1c\x85", max_size=30), max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_words_and_shingles_match_regex_reference(texts):
    sliced = pa.array(["ignored", *texts], pa.string())[1:]
    tokenized = split_words(sliced)
    actual = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert actual == [word for text in texts for word in words(lower(text))]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert build_shingle_sets(sliced, 3)[1].tolist() == [
        len(shingles(text, 3)) for text in texts
    ]


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_word_byte_offsets_are_relative_to_each_text(texts):
    starts, ends = word_byte_offsets(pa.array(["ignored", *texts], pa.string())[1:])
    expected = [(text, word) for text in texts for word in words(text)]
    for (text, word), start, end in zip(expected, starts, ends, strict=True):
        assert text.encode()[start:end] == word.encode()


@given(st.text("ab", max_size=80), st.integers(1, 20))
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(text, width):
    ngrams = [text[start : start + width] for start in range(len(text) - width + 1)]
    hashes = byte_ngram_hashes(np.frombuffer(text.encode(), np.uint8), width).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
@settings(deadline=None)
def test_sliding_window_argmin_returns_leftmost_minimum(values, window):
    starts = range(len(values) - window + 1)
    expected = [
        min(range(start, start + window), key=values.__getitem__) for start in starts
    ]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 40, window).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4), st.integers(1, 4))
@settings(deadline=None)
def test_rebatch_by_key_never_splits_key_across_batches(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(before[-1] < after[0] for before, after in zip(groups, groups[1:]))


def make_overlapping_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    unions = mix64(
        np.arange(n_pairs * (n_shared + 2 * n_unique), dtype=np.uint64)
    ).reshape(n_pairs, -1)
    elements = np.hstack([unions[:, : n_shared + n_unique], unions[:, n_unique:]])
    return elements.reshape(-1), np.full(2 * n_pairs, n_shared + n_unique)


@pytest.mark.parametrize("sketch", [minhash, fast_similarity_sketch])
@pytest.mark.parametrize("own", [1, 100])
def test_sketches_estimate_jaccard_similarity_and_meet_lsh_miss_bound(sketch, own):
    banding = tune_banding(0.75, max_miss=0.05, max_bands=12)
    sketches = sketch(*make_overlapping_pairs(1000, 6 * own, own), banding.length)
    assert (sketches[::2] == sketches[1::2]).mean() == pytest.approx(0.75, abs=0.01)
    buckets = band_hashes(sketches, banding.bands)
    miss_rate = 1 - (buckets[::2] == buckets[1::2]).any(axis=1).mean()
    assert miss_rate <= banding.miss_probability(0.75) + 0.02


def test_singleton_sketch_fills_all_bins_and_is_independent_of_batch():
    elements = mix64(np.arange(501, dtype=np.uint64))
    singleton_sketch = fast_similarity_sketch(elements[:1], np.array([1]), 64)
    assert singleton_sketch.max() < np.iinfo(np.uint64).max
    assert (
        fast_similarity_sketch(elements, np.array([1, 500]), 64)[0]
        == singleton_sketch[0]
    ).all()


@pytest.mark.parametrize("similarity", [0.3, 0.75, 0.95, 1])
def test_tune_banding_meets_miss_bound(similarity):
    banding = tune_banding(similarity, max_miss=1e-6, max_bands=64)
    assert banding.bands <= 64 and banding.miss_probability(similarity) <= 1e-6


def test_tune_banding_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="miss more"):
        tune_banding(0.1, max_miss=1e-6, max_bands=10)
