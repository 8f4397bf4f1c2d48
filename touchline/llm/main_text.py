"""Extract the main text of web pages using boosted trees and consistent DOM node selection."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from xxhash import xxh3_64_intdigest

from touchline.llm.documents import sample_by_hash
from touchline.llm.dom import Dom
from touchline.llm.dom_features import DomForest
from touchline.llm.page_layouts import SyntheticPage
from touchline.llm.tasks import to_list_array, map_texts, iter_sub_batches
from touchline.llm.trees import BoostedTrees, fit_boosted_trees
from touchline.operators.lineage import checkpoint

MAX_TRAINING_PAGES = 4_000
# Maximum number of nodes sampled per training page, weighted towards nodes with more text.
NODES_PER_PAGE = 20
BLOCK_SEPARATOR = "\n\n"
_TREES, _DEPTH, _RATE = 70, 8, 0.25


def _parse_pages(pages: list[bytes]) -> DomForest:
    return DomForest([Dom(page.decode(errors="replace")) for page in pages])


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by hash and repartition them across all cores."""
    pages = pages.withColumn("ticket", xxhash64(*pages.columns))
    sampled_hashes = sample_by_hash(
        checkpoint(pages.select("ticket").distinct()), max_pages, "ticket"
    )
    sampled_pages = pages.join(broadcast(sampled_hashes), "ticket").distinct()
    return sampled_pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "ticket"
    )


def generate_synthetic_pages(
    pages: DataFrame, n_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate up to ``n_pages`` rows of ``html`` and main ``text`` from passages in ``pages``."""
    source_pages = checkpoint(
        _sample_pages(pages.select(col("html").cast("string")), n_pages)
    )
    layouts_per_page = n_pages // max(source_pages.count(), 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, html_batch in iter_sub_batches(batches, "html"):
            for page in html_batch:
                blocks = list(filter(None, Dom(page.decode(errors="replace")).texts))
                if passages := [block for block in blocks if " " in block] or blocks:
                    seeds = (
                        xxh3_64_intdigest(page, n) for n in range(layouts_per_page)
                    )
                    layouts = [SyntheticPage(passages, seed) for seed in seeds]
                    texts = [BLOCK_SEPARATOR.join(layout.main) for layout in layouts]
                    yield pa.record_batch(
                        {"html": [layout.html for layout in layouts], "text": texts}
                    )

    return checkpoint(
        source_pages.mapInArrow(generate_batches, "html string, text string")
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield features of sampled nodes, labelled by whether the node contains a main-text block."""
    for batch, pages in iter_sub_batches(batches, "html"):
        forest = _parse_pages(pages)
        is_main, node_orders = np.zeros(len(forest.texts), bool), []
        char_counts = forest.subtree_sums(np.array(list(map(len, forest.texts))))
        for main_text, (start, stop) in zip(
            batch["text"].to_pylist(), pairwise(forest.bounds)
        ):
            leaves = start + np.flatnonzero(forest.is_text[start:stop])
            blocks = [forest.texts[leaf] for leaf in leaves], (main_text or "").split(
                BLOCK_SEPARATOR
            )
            for offset, _, size in SequenceMatcher(
                None, *blocks, autojunk=False
            ).get_matching_blocks():
                is_main[leaves[offset : offset + size]] = True
            random_keys = np.random.default_rng(int(char_counts[start])).exponential(
                size=stop - start
            )
            node_orders.append(
                start
                + np.argsort(
                    random_keys / np.sqrt(char_counts[start:stop].clip(10, 200))
                )
            )
        rows = np.column_stack([forest.subtree_sums(is_main) > 0, forest.features()])
        sampled_nodes = to_list_array(
            [rows[order[:NODES_PER_PAGE]].ravel() for order in node_orders]
        )
        yield pa.record_batch({"ticket": batch["ticket"], "nodes": sampled_nodes})


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Fit the extraction model on at most ``max_pages`` rows of ``html`` and main ``text``.

    Blocks in ``text`` are separated by blank lines. Pages are parsed on the executors, and up to
    ``NODES_PER_PAGE`` feature rows per page are collected to the driver. A model fitted on empty
    input extracts nothing.
    """
    sampled_pages = _sample_pages(labelled_pages.select("html", "text"), max_pages)
    examples = sampled_pages.mapInArrow(
        _build_training_examples, "ticket bigint, nodes array<float>"
    ).toArrow()
    n_columns = 1 + _parse_pages([b""]).features().shape[1]
    rows = (
        pc.list_flatten(examples.sort_by("ticket")["nodes"])
        .to_numpy()
        .reshape(-1, n_columns)
    )
    return fit_boosted_trees(rows[:, 1:], rows[:, 0], _TREES, _DEPTH, _RATE)


def predict_main_texts(pages: list[bytes], model: BoostedTrees) -> list[str]:
    """Return each page's selected text blocks, joined in document order."""
    forest = _parse_pages(pages)
    is_selected = forest.choose(model.log_odds(forest.features())) & forest.is_text
    return [
        BLOCK_SEPARATOR.join(
            compress(forest.texts[start:stop], is_selected[start:stop])
        )
        for start, stop in pairwise(forest.bounds)
    ]


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are trimmed and joined with a blank line. Null or empty HTML, or a page containing only
    boilerplate, yields an empty text. Duplicate rows are each processed, other columns are ignored,
    and empty input returns an empty DataFrame. No shuffle is required.
    """
    html_df = pages.select("page_id", "url", col("html").cast("string"))
    return map_texts(
        html_df, lambda batch: [predict_main_texts(batch, model)], "text string", "html"
    )
