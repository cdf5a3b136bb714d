import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from assaylake.llm.buffers import text_bytes
from assaylake.llm.hashing import SLAB_SIZE, RollingHash
from assaylake.llm.words import find_words, shingle_sets
from tests.llm.texts import make_prose, shingles, words

HASHER = RollingHash()
TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0\x1c\xa0 \t\n\r", max_size=30), min_size=1, max_size=6
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_document_boundaries(texts):
    data = text_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    spans = find_words(data)
    decoded = [
        data.values[start:stop].tobytes().decode()
        for start, stop in zip(spans.starts, spans.stops)
    ]
    assert [
        decoded[start:stop] for start, stop in zip(spans.bounds, spans.bounds[1:])
    ] == list(map(words, texts))


@given(TEXTS)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed_sets = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), 5, HASHER)
    ]
    reference_sets = list(map(shingles, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_hashes_are_independent_of_slab_boundaries():
    text = f"{make_prose(1, SLAB_SIZE)} {'z' * 3 * SLAB_SIZE} end"
    original, shifted = shingle_sets(pa.array([text, f"   {text}"]), 5, HASHER)
    assert original.tolist() == shifted.tolist() and len(original) == len(
        shingles(text)
    )
