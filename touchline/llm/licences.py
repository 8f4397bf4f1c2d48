"""Detect licence notices and SPDX tags in documents with a single Aho-Corasick pass over words."""

from __future__ import annotations

from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from touchline.llm.documents import doc_id, text
from touchline.llm.licence_expressions import (
    FAMILY_TO_CATEGORY,
    LICENCE_CATEGORIES,
    UNKNOWN,
    evaluate_expression,
)
from touchline.llm.tasks import map_texts
from touchline.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts

# Names of the three most common licences. The position of every occurrence is reported.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Additional notice phrases, as lowercase words, keyed by licence family.
NOTICE_PHRASES = {
    "agpl": ["affero general public license", "gnu agpl"],
    "all-rights-reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
        "tous droits réservés",
    ],
    "apache": ["apache licence", "apache org licenses", "apache software license"],
    "bsd": [
        "bsd license",
        "bsd 2 clause",
        "bsd 3 clause",
        "redistribution and use in source and binary forms",
    ],
    "cc-by": ["cc by 3 0", "cc by 4 0", "creative commons attribution"],
    "cc-by-nc": [
        "cc by nc",
        "creative commons attribution noncommercial",
        "creative commons attribution non commercial",
    ],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-sa": [
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ],
    "cc0": ["cc0 1 0", "creative commons zero"],
    "epl": ["eclipse public license"],
    "gfdl": ["gnu free documentation license"],
    "gpl": ["general public licence", "gnu gpl"],
    "isc": ["isc license"],
    "lgpl": [
        "lesser general public license",
        "library general public license",
        "gnu lgpl",
    ],
    "mit": ["mit licence", "permission is hereby granted free of charge"],
    "mpl": ["mozilla public license"],
    "public-domain": [
        "dedicated to the public domain",
        "released into the public domain",
    ],
}
SPDX_TAG = "spdx license identifier"
# Confidence that a text declares a licence, given a single match of each type.
_TAG_CONFIDENCE = 0.99
_NOTICE_CONFIDENCE = 0.9
_MALFORMED_CONFIDENCE = 0.5
_PHRASE_TO_FAMILY = BASE_PHRASES | {
    phrase: family for family, phrases in NOTICE_PHRASES.items() for phrase in phrases
}
_SCAN_SCHEMA = (
    "n_words bigint, base_places array<bigint>, base_labels array<string>, labels array<string>,"
    " terms string, score double"
)


@dataclass
class _LicenceMatches:
    """Accumulator for one text's matches, which are added left to right, longest first on ties."""

    base_places: list[int] = field(default_factory=list)
    base_labels: set[str] = field(default_factory=set)
    labels: set[str] = field(default_factory=set)
    strictest: int = -1
    doubt: float = 1.0
    read_up_to: int = 0

    def _state(
        self,
        families: frozenset[str],
        category: int,
        confidence: float,
        end_offset: int,
    ) -> None:
        self.labels |= families
        self.strictest = max(self.strictest, category)
        self.doubt *= 1 - confidence
        self.read_up_to = end_offset

    def add(self, phrase: str, word_index: int, source: bytes, end_offset: int) -> None:
        """Record a phrase match from word ``word_index`` to byte ``end_offset`` of ``source``."""
        if phrase in BASE_PHRASES:
            self.base_places.append(word_index)
            self.base_labels.add(BASE_PHRASES[phrase])
        if end_offset <= self.read_up_to:
            return
        if family := _PHRASE_TO_FAMILY.get(phrase):
            self._state(
                frozenset([family]),
                FAMILY_TO_CATEGORY[family],
                _NOTICE_CONFIDENCE,
                end_offset,
            )
            return
        licence_info, expression_end = evaluate_expression(
            source, end_offset + source.startswith(b":", end_offset)
        )
        if licence_info:
            self._state(*licence_info, _TAG_CONFIDENCE, expression_end)
        else:
            self._state(
                frozenset(["malformed-tag"]), UNKNOWN, _MALFORMED_CONFIDENCE, end_offset
            )

    def row(self) -> tuple:
        """Return the values of the output columns that follow ``n_words``."""
        category = LICENCE_CATEGORIES[self.strictest] if self.strictest >= 0 else None
        labels = sorted(self.labels | self.base_labels)
        return (
            self.base_places,
            sorted(self.base_labels),
            labels,
            category,
            1 - self.doubt,
        )


def _build_phrase_automaton() -> ahocorasick.Automaton:
    """Build an automaton that matches space-padded phrases in bytes decoded as Latin-1."""
    automaton = ahocorasick.Automaton()
    for phrase in [*_PHRASE_TO_FAMILY, SPDX_TAG]:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _scan(texts: list[bytes], automaton: ahocorasick.Automaton) -> tuple:
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    normalized_bytes, word_starts = words.spaced()
    matches = []
    for last_byte, phrase in automaton.iter(
        " " + normalized_bytes.tobytes().decode("latin-1")
    ):
        last_word = int(np.searchsorted(word_starts, last_byte)) - 1
        matches.append((last_word - phrase.count(" "), last_word, phrase))
    results = [_LicenceMatches() for _ in texts]
    for first_word, last_word, phrase in sorted(
        matches, key=lambda match: (match[0], -match[1])
    ):
        row = np.searchsorted(words.bounds, first_word, side="right") - 1
        if last_word < words.bounds[row + 1]:
            word_index = int(first_word - words.bounds[row])
            end_offset = int(words.ends[last_word] - words.text_starts[row])
            results[row].add(phrase, word_index, texts[row], end_offset)
    return words.counts, *zip(*(result.row() for result in results))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and detected licence information.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    - ``base_places`` holds the zero-based word index at which each ``BASE_PHRASES`` match starts,
      and ``base_labels`` lists their families.
    - ``labels`` also includes the families from all notices and SPDX tag expressions.
    - ``terms`` is the most restrictive of the ``LICENCE_CATEGORIES`` declared, or null. A phrase
      nested in a longer phrase or in an expression does not count as a separate declaration.
    - ``score`` is the confidence, from 0 to 1, that the text declares a licence.

    Null and empty texts have no words and score 0. Duplicate rows are each scanned, other columns
    are ignored, and empty input returns an empty DataFrame. No shuffle is required.
    """
    automaton = _build_phrase_automaton()
    return map_texts(
        docs.select(doc_id(), text()),
        lambda texts: _scan(texts, automaton),
        _SCAN_SCHEMA,
    )
