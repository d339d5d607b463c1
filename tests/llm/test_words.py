import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotacast.llm.shingles import build_shingle_sets
from quotacast.llm.text_blocks import TextBlock
from quotacast.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, Words
from tests.llm.corpus import get_shingles, tokenize_words

TEXTS = st.lists(
    st.none()
    | st.text("aAbÉé \n\t,\0\N{NO-BREAK SPACE}\N{GRINNING FACE}", max_size=30),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_block_tokenization_matches_per_text_tokenization(texts, block_bytes):
    actual = []
    for block in TextBlock.of(texts).blocks(block_bytes):
        words = Words.of(block, NON_ALPHANUMERIC)
        tokens = [
            word.decode()
            for word in words.spelled(np.arange(len(words.starts))).to_pylist()
        ]
        actual += [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == [
        tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts
    ]


def test_word_hashes_match_only_for_equal_words_at_any_length():
    words = [f"{'a' * length}{suffix}" for length in range(100) for suffix in "ab\0"]
    first, second = np.split(
        Words.of(TextBlock.of([" ".join(words)] * 2), WHITE_SPACE).hashes(), 2
    )
    assert len(set(first)) == len(words) and list(first) == list(second)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = build_shingle_sets(TextBlock.of(texts), width)
    raw = [get_shingles(text, width) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]
