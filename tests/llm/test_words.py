import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.words import split_words

FRAGMENTS = [*"aAbé \t\n\x0b\x0c\r\x00\x08\x0e\x1f\xa0", "eightish", "long" * 16]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text.lower()) for text in texts]
    words = split_words(pa.array(texts))
    assert words.owners().tolist() == [
        doc_index for doc_index, doc_words in enumerate(expected) for _ in doc_words
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(words.distinct)
    )
