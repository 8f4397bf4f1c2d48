"""Test the vectorized tokenization and batching shared by all operators against plain Python."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import plain_words, spaced_words
from touchline.llm.tasks import SUB_BATCH_BYTES, iter_sub_batches
from touchline.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
)

TEXTS = st.lists(
    st.text("aAbZ09_-. \t\n\x00\x1c\x7f\xa0Éé漢", max_size=40), min_size=1, max_size=5
)


@pytest.mark.parametrize(
    ("rule", "split"),
    [(WHITESPACE_TRANSLATION, spaced_words), (PUNCTUATION_TRANSLATION, plain_words)],
)
@given(texts=TEXTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(rule, split, texts):
    tokenized = TokenizedTexts([text.encode() for text in texts], rule)
    expected = [word.encode() for text in texts for word in split(text)]
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    assert tokenized.between(0, len(expected)) == expected
    assert tokenized.spaced()[0].tobytes() == b"".join(word + b" " for word in expected)
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_sub_batches_are_size_bounded_without_splitting_texts():
    texts = [None, "a" * (3 * SUB_BATCH_BYTES), *["b" * 1000] * 3000, ""]
    sub_batches = [
        values for _, values in iter_sub_batches([pa.record_batch({"text": texts})])
    ]
    assert [value.decode() for batch in sub_batches for value in batch] == [
        text or "" for text in texts
    ]
    assert all(sum(map(len, batch[:-1])) <= SUB_BATCH_BYTES for batch in sub_batches)
