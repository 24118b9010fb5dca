"""Tests that the filtered license join matches a brute-force block-to-template comparison."""

import random
from itertools import pairwise

import pytest

from milepost.llm.license_templates import NOTICES, PHRASES, Template
from milepost.llm.licenses import scan_licenses
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_prose,
    normalise_rows,
)


def brute_force_license_matches(text, templates, percent):
    words, matches = reference_tokenize(text), {}
    bigrams = list(pairwise(words))
    stride = max(len(reference_tokenize(t.text)) for t in templates)
    for template in templates:
        template_words = reference_tokenize(template.text)
        template_bigrams = set(pairwise(template_words))
        if template.phrase:
            positions = (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(template_words)] == template_words
            )
            matches |= {(pos, template): 1.0 for pos in positions}
            continue
        for start in range(0, len(bigrams), stride):
            block = bigrams[start : start + 2 * stride]
            if 100 * len(
                shared := template_bigrams.intersection(block)
            ) >= percent * len(template_bigrams):
                key = start + min(map(block.index, shared)), template
                matches[key] = max(
                    matches.get(key, 0), len(shared) / len(template_bigrams)
                )
    return len(words), sorted(
        (pos, t.label, t.phrase, score) for (pos, t), score in matches.items()
    )


def assert_matches_brute_force(spark, rows, templates, percent):
    actual = scan_licenses(documents(spark, rows), templates, percent).collect()
    expected = [
        (doc_id, *brute_force_license_matches(text, templates, percent))
        for doc_id, text in rows
    ]
    assert sum(len(row[2]) for row in expected) > 50
    assert normalise_rows(actual) == normalise_rows(expected)


def test_notices_at_every_offset_with_words_missing(spark):
    rng = random.Random(0)
    templates = PHRASES + NOTICES
    rows = make_edge_case_rows()
    for n in range(150):
        words = [
            word for word in rng.choice(templates).text.split() if rng.random() > 0.06
        ]
        rows.append(
            (
                n,
                f"{generate_prose(n, n)}\n{' '.join(words)} {generate_prose(n, 5)} {'CC' * (n % 2)}\nBY",
            )
        )
    assert_matches_brute_force(spark, rows, templates, 80)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_matches_brute_force_near_threshold_with_small_vocabulary(spark, percent):
    rng = random.Random(percent)

    def generate_text(n):
        return " ".join(rng.choices("abcde", weights=[8, 4, 2, 1, 1], k=n))

    templates = [
        Template(f"t{n}", generate_text(n), phrase=n % 3 == 0) for n in range(2, 16)
    ]
    assert_matches_brute_force(
        spark, [(n, generate_text(n)) for n in range(80)], templates, percent
    )


def test_labels_common_license_notices(spark):
    notices = {
        "Released under the MIT License.": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "See the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Rights reserved for all; the general public has no license. Kaffee mit Milch.": set(),
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(notices))).collect())
    assert [{match.label for match in row.matches} for row in actual] == list(
        notices.values()
    )


def test_handles_empty_input_and_rejects_single_word_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("x", "copyleft")])
