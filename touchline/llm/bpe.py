"""Byte-level BPE encoding and decoding using a tokenization automaton."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from touchline.llm.documents import doc_id, text
from touchline.llm.pieces import load_character_classes, pre_tokenize
from touchline.llm.tasks import list_array_from_offsets, map_texts
from touchline.llm.token_automaton import TokenAutomaton, compile_merges
from touchline.llm.words import offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Each task caches token ids per pre-token and clears the cache when it reaches roughly this size.
_MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 130
# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary. ``labels`` maps each token id to its bytes."""

    automaton: TokenAutomaton
    labels: pa.Array
    specials: dict[bytes, int]
    classes: np.ndarray

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        label_indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.labels)),
            flat_ids,
            len(self.labels) - 1,
        )
        list_offsets = offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            list_array_from_offsets(self.labels.take(label_indices), list_offsets), b""
        )
        return [value.decode(errors="replace") for value in joined.to_pylist()]


class Encoder:
    """Per-task encoder that caches pre-tokens and runs the automaton only on a cache miss."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._room = 0

    def _learn(self, pre_token: bytes) -> bytes:
        if self._room <= 0:
            self._known.clear()
            self._room = _MAX_CACHE_BYTES
        special_id = self._tokenizer.specials.get(pre_token)
        token_ids = (
            self._tokenizer.automaton.encode(pre_token)
            if special_id is None
            else [special_id]
        )
        self._known[pre_token] = packed_ids = array("i", token_ids).tobytes()
        self._room -= _CACHE_ENTRY_OVERHEAD_BYTES + len(pre_token) + len(packed_ids)
        return packed_ids

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text. The texts must be valid UTF-8."""
        pre_tokens, text_offsets = pre_tokenize(
            texts, self._tokenizer.classes, self._tokenizer.specials
        )
        pre_tokens = pre_tokens.dictionary_encode()
        get_cached = self._known.get
        encode_and_cache = self._learn
        packed_ids = [
            get_cached(pre_token) or encode_and_cache(pre_token)
            for pre_token in pre_tokens.dictionary.to_numpy(False)
        ]
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids_by_pre_token = list_array_from_offsets(
            np.frombuffer(b"".join(packed_ids), np.int32), offsets(lengths)
        )
        token_ids = ids_by_pre_token.take(pre_tokens.indices)
        return list_array_from_offsets(
            token_ids.flatten(), token_ids.offsets.to_numpy()[text_offsets]
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Compile a ``tokenizer.json`` file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The compiled tables are serialized with the job, so executors do not need access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(Path(path).read_bytes())
    _validate_tokenizer_config(config)
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    model = config["model"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    vocab = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token.encode() not in special_tokens
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs], vocab
    )
    id_to_token = {
        token_id: token for token, token_id in (vocab | special_tokens).items()
    }
    labels = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
    )
    return Tokenizer(automaton, labels, special_tokens, load_character_classes(spark))


def encode_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, plus ``decoded`` text if ``round_trip``.

    Special tokens in the text map to their ids, but none are inserted. Null and empty texts have
    no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    encoder = Encoder(tokenizer)

    def encode_batch(texts: list[bytes]) -> list:
        token_ids = encoder.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)] if round_trip else [token_ids]

    texts_df = docs_df.select(doc_id(), make_valid_utf8(text()).alias("text"))
    return map_texts(
        texts_df, encode_batch, "token_ids array<int>" + ", decoded string" * round_trip
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, which is empty for null ``token_ids``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(tokenizer.decode(batch["token_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    token_ids_df = encoded_df.select(doc_id(), col("token_ids").cast("array<int>"))
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")
