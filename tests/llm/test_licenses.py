"""Test license scanning against a Python reference that evaluates every rule. The notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, Phase, find, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA, ascii_lower, generate_text
from tests.support import assert_rows_equal, explain_plan, collect_rows
from wharfline.llm.jobs import document_licenses
from wharfline.llm.license_rules import SIGNATURES, parse_signatures
from wharfline.llm.licenses import scan_licenses

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * the GNU Lesser General Public\n * License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Photo: CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "© 2020. Tous droits réservés. Code: GPLv3+": ["all-rights-reserved", "gpl-3"],
    "This poem is not in the public domain, and the author took artistic license.": [],
    "Submit licensed drivers under the mit licenses office at cc by ncx": [],
}


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_detections(text):
    normalized = " ".join(extract_words(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    ]
    outermost = [
        a
        for a in matches
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in matches)
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in outermost)
    ]
    return sorted(match for match in unsuppressed if SIGNATURES[match[2]].label)


def collect_match_spans(scanned):
    rows = sorted(collect_rows(scanned.select("doc_id", "detections")))
    return [
        [(match["first_word"], match["last_word"], match["rule"]) for match in matches]
        for _, matches in rows
    ]


def test_assigns_most_specific_label_to_notices(frame):
    scanned = scan_licenses(frame(TEXT_SCHEMA, enumerate(LICENSE_NOTICES)))
    assert_rows_equal(
        scanned.selectExpr("text", "labels", "score > 0"),
        [(*case, bool(case[1])) for case in LICENSE_NOTICES.items()],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        explain_plan(scanned.select("labels")).split("\n\n")[0],
    )


def test_prefiltering_and_suppression_match_brute_force(frame):
    fast_settings = settings(
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789 éêèóúüż’"
    strategies = (
        st.from_regex(signature.pattern, fullmatch=True, alphabet=alphabet)
        for signature in SIGNATURES
    )
    examples = [find(strategy, bool, settings=fast_settings) for strategy in strategies]
    rng = random.Random(0)
    texts = [*examples, *(" ".join(rng.choices(examples, k=12)) for _ in range(60))]
    assert len(SIGNATURES) > 200
    assert collect_match_spans(
        scan_licenses(frame(TEXT_SCHEMA, enumerate(texts)))
    ) == list(map(plain_detections, texts))


def test_span_containment_overrides_rule_precedence(frame):
    rules = parse_signatures(
        "inner b b\nright c b c\nleft a a b\nouter d a b c d\ntwin c b c", 0.5
    )
    scanned = scan_licenses(
        frame(TEXT_SCHEMA, enumerate(["b", "a b", "b c", "a b c", "a b c d b"])), rules
    )
    assert collect_match_spans(scanned) == [
        [(0, 0, 0)],
        [(0, 1, 2)],
        [(0, 1, 1)],
        [(1, 2, 1)],
        [(0, 3, 3), (4, 4, 0)],
    ]


def test_counts_base_phrases_in_edge_case_and_long_texts(
    spark, frame, sample_documents, tmp_path
):
    long_text = (
        f"{generate_text(0, 50_000)} {'CC-BY-NC; Apache License, Version 2.0! ' * 5000}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_NOTICES,
        long_text,
        "cc by nc",
        "cc by ncé",
        "under the mİt license",
        "cc cc by nc cc by",
    ]
    rows = [
        *enumerate([*texts, *(doc["text"] for doc in sample_documents)]),
        (None, "cc by nc"),
        (None, "cc by nc"),
    ]
    frame(TEXT_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        words = extract_words(text)
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (3, 4)
        )
        matches = {
            start: BASE_LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in BASE_LICENSE_PHRASES
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    assert_rows_equal(
        document_licenses(spark, str(tmp_path)).drop("labels", "score"),
        [build_expected_row(*row) for row in rows],
    )


def test_handles_column_collisions_and_empty_input(frame):
    scanned = scan_licenses(
        frame("text string, Labels int, line int", [("ISC License", 1, 2)])
    )
    assert_rows_equal(scanned.select("labels", "line"), [(["isc"], 2)])
    assert collect_rows(scan_licenses(frame(TEXT_SCHEMA, []))) == []
