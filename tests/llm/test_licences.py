"""Tests for the licence scan, compared against brute-force template matching on every passage and window."""

import re
import textwrap
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import regex

from invoice_chaser.llm import queries
from invoice_chaser.llm.licence_templates import TEMPLATES, Template
from invoice_chaser.llm.licences import MAX_WINDOW_WORDS, scan_licences
from tests.comparing import to_multiset
from tests.llm.corpus import documents, replace_random_words, prose
from tests.plans import physical_plan


def words_of(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licenc", "licens"))


def score_match(bigrams, template, start, end):
    licence, template_bigrams, _ = template
    return (
        len(template_bigrams - bigrams) - len(template_bigrams & bigrams),
        -2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams)),
        licence,
        start,
        end,
    )


TEMPLATE_BIGRAMS = [
    (licence, set(pairwise(words_of(text))), len(words_of(text)))
    for licence, text in TEMPLATES
]
NOTICE_TEMPLATES = [
    template for template in TEMPLATE_BIGRAMS if template[2] <= MAX_WINDOW_WORDS
]
FULL_LICENCE_TEXTS = dict(
    template for template in TEMPLATES if len(words_of(template.text)) > 90
)


def brute_force(text):
    delimiters = (r"[.!?]\s+", r"[\r\n]+", r"\n[^\p{L}\p{N}\n]*\n")
    words = words_of(text)
    candidates = [
        score_match(set(pairwise(words)), template, 0, len(words))
        for template in TEMPLATE_BIGRAMS
    ]
    for passages in (
        list(map(words_of, regex.split(delimiter, text))) for delimiter in delimiters
    ):
        for passage, end in zip(passages, accumulate(map(len, passages))):
            bigrams = set(pairwise(passage))
            candidates += [
                score_match(bigrams, template, end - len(passage), end)
                for template in NOTICE_TEMPLATES
            ]
    for size, templates in groupby(
        sorted(NOTICE_TEMPLATES, key=itemgetter(2)), itemgetter(2)
    ):
        windows = [
            set(pairwise(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]
        for template in templates:
            candidates += [
                score_match(bigrams, template, offset, offset + size)
                for offset, bigrams in enumerate(windows)
                if bigrams & template[1]
            ]
    matched_positions, best_scores = set(), {}
    for _, neg_dice, licence, start, end in sorted(
        candidate for candidate in candidates if -candidate[1] >= 0.8
    ):
        if matched_positions.isdisjoint(range(start, end)):
            matched_positions.update(range(start, end))
            best_scores.setdefault(licence, -neg_dice)
    return list(best_scores.items())


def test_pruning_preserves_all_matches(spark):
    notice_texts = [
        text for _, text in TEMPLATES if len(words_of(text)) <= MAX_WINDOW_WORDS
    ]
    notices = [
        replace_random_words(text, seed, seed % 3 % len(text.split()))
        for seed, text in enumerate(notice_texts)
    ]
    wrapped = [
        textwrap.indent(textwrap.fill(notice.upper(), 60), " * ") for notice in notices
    ]
    texts = [
        f"{prose(1, 30)}\n *\n{first}\n\n{prose(2, 9)}. {second}"
        for first, second in zip(wrapped, reversed(notices))
    ]
    texts += [
        replace_random_words(FULL_LICENCE_TEXTS["CC0-1.0"], 1, edits)
        for edits in (0, 60, 200)
    ]
    actual = [
        list(map(tuple, row.matches))
        for row in scan_licences(documents(spark, enumerate(texts))).collect()
    ]
    assert actual == list(map(brute_force, texts))
    assert {len(matches) for matches in actual} >= {0, 1, 2}


def test_licence_files_and_notices_match_manual_labels(spark):
    # The copyright holders and projects are fictional.
    def make_licence_file(licence, *replacements):
        text = FULL_LICENCE_TEXTS[licence]
        for pattern, replacement in replacements:
            assert regex.search(pattern, text)
            text = regex.sub(pattern, replacement, text)
        return f"Copyright (c) 2020 Foo Ltd.\nAll rights reserved.\n\n{textwrap.fill(text, 72)}"

    with_bullets = (r"\b[1-4]\. ", "* ")
    with_holder_name = (r"(?i)the copyright holders?", "Foo Ltd")
    cc_prefix = "This work is licensed under a Creative Commons"
    labelled = [
        *((licence, make_licence_file(licence)) for licence in FULL_LICENCE_TEXTS),
        ("Apache-2.0", make_licence_file("Apache-2.0", (r"(?s)APPENDIX.*", ""))),
        (
            "GPL-2.0",
            make_licence_file("GPL-2.0", (r"(?s)How to Apply These Terms.*", "")),
        ),
        (
            "BSD-2-Clause",
            make_licence_file("BSD-2-Clause", with_bullets, with_holder_name),
        ),
        (
            "BSD-3-Clause",
            make_licence_file("BSD-3-Clause", with_bullets, with_holder_name),
        ),
        (
            "BSD-3-Clause",
            make_licence_file(
                "BSD-3-Clause",
                (r"Neither .*? may be", "The name of the author may not be"),
            ),
        ),
        (
            "BSD-3-Clause",
            f"{textwrap.indent(make_licence_file('BSD-3-Clause', with_holder_name), '// ')}\n{prose(1, 2000)}",
        ),
        (
            "CC-BY-NC-4.0",
            f"{cc_prefix} Attribution-NonCommercial 4.0 International License.",
        ),
        (
            "CC-BY-NC-ND-4.0",
            f"{cc_prefix} Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        ),
        ("CC-BY-NC-SA-4.0", "Photographs by Foo are licensed under CC BY-NC-SA 4.0."),
        ("CC-BY-SA-3.0", f"{cc_prefix} Attribution-ShareAlike 3.0 Unported License."),
        (
            "LGPL-2.1",
            "Bar is distributed under the GNU Lesser General Public License, version 2.1.",
        ),
        (
            "LGPL-2.0",
            FULL_LICENCE_TEXTS["LGPL-2.0"].split("How to Apply These Terms")[1],
        ),
        (
            None,
            "The committee reserved its judgement on the licence of the public house.",
        ),
    ]
    actual = scan_licences(
        documents(spark, enumerate(text for _, text in labelled))
    ).collect()
    assert [row.licence for row in actual] == [licence for licence, _ in labelled]
    assert {
        "BSD-3-Clause",
        "CC0-1.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
    } <= FULL_LICENCE_TEXTS.keys()


def test_detects_notices_embedded_in_text(spark):
    # The notices and their copyright holders are fictional.
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0)
    gpl = "under the GNU General Public License, version"
    expected = {
        "This project is licensed under the MIT License.": [("MIT", 1.0)],
        "Copyright 2020 Foo, all rights reserved.": [reserved],
        "By Foo, all rights reserved, released under\nthe ISC licence since May": [
            ("ISC", 1.0),
            reserved,
        ],
        f"{prose(1, 40)} licensed {gpl} 3 {prose(2, 40)}": [("GPL-3.0", 1.0)],
        f"Foo is licensed {gpl} 3 and Bar is released {gpl} 2 for now": [
            ("GPL-2.0", 1.0),
            ("GPL-3.0", 1.0),
        ],
        "This work is licensed under the GNU (the) General Public License version 3": [
            ("GPL-3.0", 20 / 23)
        ],
        f"{prose(3, 40)} this is free and unencumbered software released into the public realm": [
            ("Unlicense", 0.9)
        ],
        "All seats are reserved under the rights of the MIT choir.": [],
    }
    actual = [
        list(map(tuple, row.matches))
        for row in scan_licences(documents(spark, enumerate(expected))).collect()
    ]
    assert actual == list(expected.values())


def test_threshold_ties_and_edge_case_rows(spark):
    templates = [Template("B", "a b c d e f"), Template("A", "z b c d e f")]
    rows = [
        (1, "y b c d e f"),
        (2, "y b c d e y"),
        (None, "a b c d e f"),
        (3, None),
        (3, None),
        (4, ""),
        (5, "f"),
    ]
    result_df = scan_licences(
        documents(spark, [*rows, (6, "x " * 200_000 + "\nA, b-c (d) e f")]), templates
    )
    unmatched = [(doc_id, None, 0.0) for doc_id in (2, 3, 3, 4, 5)]
    assert to_multiset(result_df.drop("matches")) == to_multiset(
        [(1, "A", 0.8), (None, "B", 1.0), (6, "B", 1.0), *unmatched]
    )
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(result_df).split("\n\n")[0]
    )


def test_sample_licences(spark, data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], ",".join(name for name, _ in brute_force(row["text"])))
        for row in rows
    ]
    assert any(names for _, names in expected)
    assert to_multiset(
        queries.document_licences(spark, str(data_root / "sf0.001")),
        "doc_id",
        "licences",
    ) == to_multiset(expected)
