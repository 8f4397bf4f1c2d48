"""Document likelihood scoring with a context-tree model and a unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, sign, zeroifnull

from touchline.llm.context_tree import byte_grams, compute_code_lengths
from touchline.llm.documents import doc_id, text
from touchline.llm.tallies import MAX_BROADCAST_KEYS, count_units, sum_weights
from touchline.llm.words import TokenizedTexts

CONTEXT_BYTES = 4
_END_TOKEN = 0


def _build_token_sequences(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = CONTEXT_BYTES,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are whitespace-delimited words with A-Z lowercased, followed by one end token, and are
    identified by 64-bit hashes. In addition to ``doc_id`` and ``held_out``, the result contains:

    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens``;
    - ``base_score``, the unigram log10 probability with additive smoothing of 0.5;
    - ``score``, the log10 probability of the text's ``n_bytes`` under context-tree weighting with
      ``depth`` bytes of context, also reported as ``bits_per_byte``. Scoring does not update the
      model.

    A null, empty or blank text consists of just the end token. Duplicate rows are each counted and
    scored. With no training rows, every byte costs eight bits. Other columns are ignored, and empty
    input returns an empty DataFrame. At most ``broadcast_keys`` entries of each model are
    broadcast; this limit does not affect the scores.
    """
    texts = docs.select(doc_id(), held_out.eqNullSafe(True).alias("held_out"), text())
    vocabulary = count_units(texts, _build_token_sequences)
    count = col("count")
    n_train_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    smoothed_prob = (count + 0.5) / (n_train_tokens + 0.5 * (vocab_size + 1))
    baseline = vocabulary.withColumns(
        {"n_known": sign(count), "base_score": log10(smoothed_prob)}
    )

    extract_ngrams = partial(byte_grams, depth=depth)
    code_lengths = compute_code_lengths(count_units(texts, extract_ngrams), depth)
    weight_tables = {
        "n_tokens": (_build_token_sequences, baseline),
        "n_bytes": (extract_ngrams, code_lengths),
    }
    return sum_weights(texts, weight_tables, broadcast_keys).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("bigint"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )
