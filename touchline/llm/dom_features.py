"""Feature extraction for DOM nodes and tree-consistent selection of main content."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import chain, product
from operator import or_

import numpy as np

from touchline.llm.dom import TEXT_NODE, Dom
from touchline.llm.words import offsets, bounds_to_segment_ids

# Keywords found in tags, class names, ids and roles, grouped by the page region they indicate.
KEYWORD_GROUPS = {
    "content": "article main body content entry post story text prose blog".split(),
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination toolbar".split(),
    "header": "header masthead topbar branding logo".split(),
    "footer": "footer foot contentinfo colophon copyright legal bottom address".split(),
    "sidebar": "aside sidebar side widget complementary related recommended trending rail".split(),
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup disclaimer".split(),
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "social": "share sharing social tags byline meta".split(),
    "comments": "comment comments reply replies respond discussion disqus responses".split(),
}
# Words that form compounds with a keyword, as in "cookiebar", but carry no signal on their own.
_NEUTRAL_WORDS = (
    "area bar block box container inner left list page panel reader right section site top user"
    " wrap wrapper"
).split()
_TAG_GROUPS = [
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dd dt",
    "table thead tbody tr td th caption",
    "blockquote pre figure figcaption",
    "article",
    "main",
]
_TAG_TO_GROUP = {tag: i for i, group in enumerate(_TAG_GROUPS) for tag in group.split()}
_KEYWORD_TO_BIT = {
    word: 1 << i for i, words in enumerate(KEYWORD_GROUPS.values()) for word in words
}
_CONTENT_BIT = _KEYWORD_TO_BIT["content"]
_SUBWORD_TO_BIT = dict.fromkeys(["", *_NEUTRAL_WORDS], 0) | _KEYWORD_TO_BIT
# Both halves of a compound must be known words, otherwise "research" would match "search".
_TOKEN_TO_BITMASK = {
    a + b: _SUBWORD_TO_BIT[a] | _SUBWORD_TO_BIT[b]
    for a, b in product(_SUBWORD_TO_BIT, repeat=2)
}
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _compute_keyword_bitmask(names: str) -> int:
    return reduce(
        or_,
        (
            _TOKEN_TO_BITMASK.get(token.lower(), 0)
            for token in _NAME_TOKEN_RE.findall(names)
        ),
        0,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class DomForest:
    """The nodes of a batch of pages, stored in flat arrays. Each root is its own parent."""

    def __init__(self, pages: Sequence[Dom]) -> None:
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        self.bounds = offsets([len(page.tags) for page in pages])
        self.root = self.bounds[bounds_to_segment_ids(self.bounds)]
        self.parent = self.root + np.maximum(concat_field("parents"), 0)
        self.texts = concat_field("texts")
        tags = concat_field("tags")
        names = concat_field("names")
        self.is_text = np.array([tag == TEXT_NODE for tag in tags])
        self._group = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in tags])
        bitmasks = {name: _compute_keyword_bitmask(name) for name in {*tags, *names}}
        self._cues = np.array(
            [bitmasks[tag] | bitmasks[name] for tag, name in zip(tags, names)]
        )
        signature_ids: dict[tuple, int] = {}
        signatures = zip(self.parent.tolist(), tags, names)
        self._kin = np.array(
            [
                signature_ids.setdefault(signature, len(signature_ids))
                for signature in signatures
            ]
        )
        self._counts = [
            np.array(concat_field(name))
            for name in ("link_chars", "inner_tags", "controls")
        ]

        depths = [0] * len(tags)
        for node, parent in enumerate(self.parent.tolist()):
            depths[node] = depths[parent] + (node != parent)
        self._depth = np.array(depths)
        self._levels = np.split(
            np.argsort(self._depth), np.bincount(self._depth).cumsum()
        )[1:-1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(np.float64)
        for nodes in reversed(self._levels):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def _along_paths(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Accumulate ``values`` with ``combine`` along the path from the root to each node."""
        values = values.copy()
        for nodes in self._levels:
            values[nodes] = combine(values[nodes], values[self.parent[nodes]])
        return values

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        return self._along_paths(
            np.maximum, np.where(mask, np.arange(len(mask)), self.root)
        )

    def _sibling_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        sibling_group = np.where(self._depth > 0, self.parent, -1 - self.root)
        order = np.argsort(sibling_group, kind="stable")
        rank, sibling_group = np.argsort(order), sibling_group[order]
        start, stop = (
            np.searchsorted(sibling_group, sibling_group, side)[rank]
            for side in ("left", "right")
        )
        features = [
            rank - start,
            stop - rank - 1,
            _safe_divide(chars[self.parent], stop - start),
        ]
        n_similar, similar_chars = (
            np.bincount(self._kin, weights)[self._kin] for weights in (None, chars)
        )
        features += [
            n_similar,
            stop - start - n_similar,
            _safe_divide(similar_chars, chars[self.parent]),
        ]
        for adjacent_rank in (rank - 1, rank + 1):
            neighbour, exists = order.take(adjacent_rank, mode="clip"), (
                start <= adjacent_rank
            ) & (adjacent_rank < stop)
            features += [
                np.where(exists, value[neighbour], -1)
                for value in (chars, link_density)
            ]
        return features

    def features(self) -> np.ndarray:
        """Return one row per node of density, keyword, depth, sibling and ancestor features."""
        text_lengths = np.array(list(map(len, self.texts)))
        parent = self.parent
        root = self.root
        element = np.where(self.is_text, parent, np.arange(len(parent)))
        tag_group = self._group[element]
        keyword_bits = self._along_paths(np.bitwise_or, self._cues)
        is_headline = self._group == _TAG_TO_GROUP["h1"]
        is_landmark = self._group >= _TAG_TO_GROUP["article"]
        text_masks = (
            True,
            tag_group == _TAG_TO_GROUP["p"],
            keyword_bits == _CONTENT_BIT,
            keyword_bits <= _CONTENT_BIT,
        )
        node_counts = [
            *(text_lengths * mask for mask in text_masks),
            self.is_text,
            is_headline,
            is_landmark,
        ]
        sums = self.subtree_sums(np.column_stack([*node_counts, *self._counts])).T
        chars, paragraph_chars, content_chars, non_boilerplate_chars = sums[
            : len(text_masks)
        ]
        n_blocks, n_headlines, n_landmarks, link_chars, n_tags, n_controls = sums[
            len(text_masks) :
        ]

        link_density = _safe_divide(link_chars, chars)
        subtree_features = [
            link_density,
            _safe_divide(chars, chars[root]),
            n_blocks,
            n_headlines,
            n_landmarks,
            n_controls,
        ]
        boilerplate_ancestor = self._nearest(self._cues > _CONTENT_BIT)
        headline_ancestor = self._nearest(n_headlines > 0)
        # The nearest ancestor-or-self whose parent's subtree contains a headline.
        branch = self._nearest(n_headlines[parent] > 0)
        is_continuation = (self._cues == _CONTENT_BIT) & (
            np.bincount(self._kin, n_headlines)[self._kin] > 0
        )
        context_nodes = (
            element,
            parent[element],
            boilerplate_ancestor,
            headline_ancestor,
            branch,
        )
        chars_before = offsets(text_lengths)[:-1]
        headlines_before = offsets(is_headline)[:-1]
        last_headline = np.maximum.accumulate(
            np.where(is_headline, np.arange(len(root)), root)
        )
        headline_depth = self._depth[last_headline] - self._depth[headline_ancestor]
        columns = [
            self.is_text,
            self._depth,
            chars,
            _safe_divide(chars, n_blocks),
            _safe_divide(chars, n_tags),
            *(
                _safe_divide(count, chars)
                for count in (paragraph_chars, content_chars, non_boilerplate_chars)
            ),
            *(tag_group == i for i in range(len(_TAG_GROUPS))),
            *(keyword_bits >> i & 1 for i in range(len(KEYWORD_GROUPS))),
            self._cues[element] > _CONTENT_BIT,
            keyword_bits > _CONTENT_BIT,
            self._along_paths(np.add, is_landmark.astype(np.int64)),
            *(value[nodes] for nodes in context_nodes for value in subtree_features),
            *(value[element] for value in self._sibling_features(chars, link_density)),
            self._depth[element] - self._depth[boilerplate_ancestor],
            self._depth[element] - self._depth[headline_ancestor],
            np.where(is_headline[last_headline], _safe_divide(1, headline_depth), 0),
            n_blocks[root] - n_blocks[headline_ancestor],
            n_blocks[parent[element]] - n_blocks[element],
            keyword_bits[headline_ancestor] & _CONTENT_BIT,
            is_continuation[branch],
            np.bincount(self._kin)[self._kin[parent[element]]],
            headlines_before - headlines_before[root],
            _safe_divide(chars_before - chars_before[root], chars[root]),
            *(
                value[root] > 0
                for value in (
                    content_chars,
                    non_boilerplate_chars,
                    n_headlines,
                    n_landmarks,
                )
            ),
        ]
        return np.array(columns, np.float32).T

    def choose(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely set of main-content nodes, given per-node ``log_odds``.

        The selection is tree-consistent: a selected node's parent is selected, and a selected
        element has a selected child. Gains are accumulated bottom-up, then nodes are selected
        top-down.
        """
        gain = log_odds.astype(np.float64)
        best_child_gain = np.where(self.is_text, 0, -np.inf)
        for nodes in reversed(self._levels):
            gain[nodes] += np.minimum(best_child_gain[nodes], 0)
            np.add.at(gain, self.parent[nodes], np.maximum(gain[nodes], 0))
            np.maximum.at(best_child_gain, self.parent[nodes], gain[nodes])
        is_candidate = (gain > 0) | (gain == best_child_gain[self.parent])
        is_candidate = np.where(
            self._depth > 0, is_candidate, gain + np.minimum(best_child_gain, 0) > 0
        )
        return self._along_paths(np.logical_and, is_candidate)
