"""Test the tokenization automaton against a naive BPE implementation and the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import os
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, collect_row_counts, read_table_rows
from touchline.llm import bpe, queries
from touchline.llm.token_automaton import compile_merges

FRAGMENTS = [
    *"' s t r e v m l d S a 1 ² ! é 漢 \U0001f600 \x00 \u0301".split(" "),
    "'ll",
    "<|",
]
FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "<|endoftext|>",
]


def get_vocabulary_path(name: str = bpe.DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(get_vocabulary_path())


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([code]) for code in word]
    for merge, pos in itertools.product(merges, range(len(word))):
        if tuple(tokens[pos : pos + 2]) == merge:
            tokens[pos : pos + 2] = [b"".join(merge)]
    return tokens


@settings(deadline=None, max_examples=60)
@given(st.integers())
def test_automaton_accepts_exactly_the_reference_tokenization(seed):
    rng = Random(seed)
    vocabulary = [b"a", b"b"]
    merges = []
    while len(merges) < 8:
        merge = rng.choice(vocabulary), rng.choice(vocabulary)
        if b"".join(merge) not in vocabulary:
            merges.append(merge)
            vocabulary.append(b"".join(merge))
    ids = {bytes([code]): code for code in range(256)} | dict(
        zip(vocabulary[2:], itertools.count(256))
    )
    automaton = compile_merges(merges, ids)
    reachable = [
        token for token in vocabulary if reference_bpe_merge(token, merges) == [token]
    ]
    for path in itertools.product(reachable, repeat=3):
        token_ids, word = [ids[token] for token in path], b"".join(path)
        states = [0, *(automaton.target[token_id] for token_id in token_ids)]
        expected = [ids[token] for token in reference_bpe_merge(word, merges)]
        assert all(map(automaton.has_arc, states, token_ids)) == (token_ids == expected)
        assert automaton.encode(word) == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_library_and_round_trips(tokenizer, library, texts):
    ids = bpe.Encoder(tokenizer).encode([text.encode() for text in texts])
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids) == texts


@given(st.lists(st.integers(0, 50_300) | st.integers(90, 260)))
def test_decode_matches_library(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False), ""]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    encoded_df = bpe.encode_documents(documents(spark, edge_case_rows()), tokenizer)
    texts = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert to_multiset(
        (row.doc_id, *row.token_ids) for row in encoded_df.collect()
    ) == to_multiset((doc_id, *library.encode(text).ids) for doc_id, text in texts)
    assert collect_row_counts(
        bpe.decode_documents(encoded_df, tokenizer)
    ) == to_multiset(texts)
    assert bpe.encode_documents(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(spark, get_vocabulary_path("word_bpe_49k.json"))


def test_token_digests_query_matches_library(spark, small_dir, library):
    def compute_digests(row: dict) -> tuple:
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = to_multiset(
        map(compute_digests, read_table_rows(small_dir, "documents"))
    )
    assert collect_row_counts(queries.token_digests(spark, small_dir)) == expected
