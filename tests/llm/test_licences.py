"""Test licence scanning against a naive phrase search, and SPDX expression evaluation."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import documents, edge_case_rows, plain_words
from tests.support import to_multiset, collect_row_counts, read_table_rows
from touchline.llm import queries
from touchline.llm.licence_expressions import LICENCE_CATEGORIES, evaluate_expression
from touchline.llm.licences import scan_licences
from touchline.sources.tables import table_path

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@pytest.mark.parametrize(
    ("expression", "families", "terms"),
    [
        ("MIT", "mit", "permissive"),
        ("MIT OR GPL-2.0+", "gpl mit", "permissive"),
        ("MIT AND GPL-3.0-or-later */", "gpl mit", "copyleft"),
        ("CC0-1.0 OR MIT AND AGPL-3.0", "agpl cc0 mit", "public domain"),
        ("(CC0-1.0 or MIT) and AGPL-3.0", "agpl cc0 mit", "copyleft"),
        (
            "BSD-3-Clause AND GPL-2.0 WITH Classpath-exception-2.0",
            "bsd gpl",
            "weak copyleft",
        ),
        ("CC-BY-NC-SA-4.0. OR MIT", "cc-by-nc", "restricted"),
        ("Apache-2.0 applies here\nOR ISC", "apache", "permissive"),
        ("LicenseRef-Mine AND mitre", "other", "unknown"),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, "mit", "permissive", id="deep"),
    ],
)
def test_expressions_evaluate_to_expected_families_and_terms(
    expression, families, terms
):
    licensing, _ = evaluate_expression(expression.encode())
    assert (sorted(licensing.families), LICENCE_CATEGORIES[licensing.terms]) == (
        families.split(),
        terms,
    )


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "()", "MIT WITH (A OR B)"]
)
def test_malformed_expressions_evaluate_to_none(expression):
    assert evaluate_expression(expression.encode())[0] is None


def test_scan_derives_labels_and_terms_from_notices_and_spdx_tags(spark):
    cases = {
        "// SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT": (
            ["cc-by-nc", "mit"],
            "permissive",
        ),
        "the GNU Lesser General\n * Public License": (["gpl", "lgpl"], "weak copyleft"),
        "é MIT License. Tous droits réservés.": (
            ["all-rights-reserved", "mit"],
            "restricted",
        ),
        "SPDX-License-Identifier:": (["malformed-tag"], "unknown"),
        "permit licenses, submit license": ([], None),
    }
    actual = (
        scan_licences(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.terms) for row in actual] == list(cases.values())
    assert [row.score for row in actual] == pytest.approx([0.99, 0.9, 0.99, 0.5, 0])
    assert scan_licences(documents(spark, [])).collect() == []


def test_query_finds_every_base_phrase_occurrence(spark, small_dir, tmp_path):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = plain_words(text)
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for n in range(len(words))
            for size in (2, 3)
        )
        matches = {n: PHRASES[ngram] for n, ngram in ngrams if ngram in PHRASES}
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    rng = Random(0)
    tokens = "MIT_ mit license, License apache general-public é".split()
    rows = [
        (n, " ".join(rng.choices(tokens, k=n % 9))) for n in range(300)
    ] + edge_case_rows()
    rows += [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    documents(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    actual_df = queries.licence_findings(spark, str(tmp_path)).drop(
        "labels", "score", "terms"
    )
    assert collect_row_counts(actual_df) == to_multiset(
        build_expected_row(*row) for row in rows
    )
