"""Words and their hashes, as the tasks compute them."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.tasks import text
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x00é\xa0😀", max_size=40), max_size=8
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_words_and_runs_of_words_have_equal_hashes_only_if_they_are_equal(texts, width):
    tokens = text.tokenize(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for value in texts for word in split_words(value)]
    assert [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == words
    assert tokens.counts.tolist() == [len(split_words(value)) for value in texts]
    runs = [tuple(words[at : at + width]) for at in range(len(words) - width + 1)]
    hashes = text.ngram_hashes(tokens.hashes(), width).tolist()
    assert (
        len(set(runs)) == len(set(hashes)) == len(set(zip(runs, hashes, strict=True)))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_pieces_hold_every_text_once(texts, size):
    assert [
        value
        for piece in text.chunk_slices(pa.array(texts, pa.string()), size)
        for value in texts[piece]
    ] == texts
