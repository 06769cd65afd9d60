import random
import re
from itertools import permutations

import pytest

from snaplake.llm import licenses
from snaplake.llm.license_notices import COMMON_NOTICES
from snaplake.llm.licenses import compute_required_bands, scan_licenses
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import sort_rows, edge_case_texts, generate_text, texts


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_edited_notices_at_any_offset_match_brute_force(spark):
    rng = random.Random(0)
    templates = [
        (f"made-up-{size}", generate_text(size, size))
        for size in (3, 4, 7, 18, 19, 60, 300)
    ]
    rows = edge_case_texts()
    for doc_id in range(200):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(2 + len(words) // 12)):
            words.insert(rng.randrange(len(words)), "inserted")
        notice = "\n * ".join(words).upper()
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1000, doc_id)} {notice}. {generate_text(doc_id + 2000, doc_id % 3)}",
            )
        )

    def reference_matches(text: str | None) -> list[tuple]:
        doc_shingles = shingles(text)
        containments = [
            (name, len(doc_shingles & shingles(template)) / len(shingles(template)))
            for name, template in templates
        ]
        return sorted(match for match in containments if match[1] >= 0.8)

    results = scan_licenses(texts(spark, rows), templates).collect()
    actual = [(row.doc_id, [*map(tuple, row.license_matches)]) for row in results]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_matches(text)) for doc_id, text in rows
    )
    assert 80 < sum(bool(row.licenses) for row in results) < 200


def test_identifies_common_notices_and_ignores_scattered_words(spark):
    rows = list(
        enumerate(
            f"{generate_text(1, 30)} {text} {generate_text(2, 9)}"
            for _, text in COMMON_NOTICES
        )
    )
    rows.append((-1, f"under the MIT {generate_text(3, 50)} the MIT License"))
    rows.append(
        (
            -2,
            "All rights reserved. Released under the MIT License. All rights reserved.",
        )
    )
    actual = dict(
        scan_licenses(texts(spark, rows)).select("doc_id", "licenses").collect()
    )
    expected = {n: [name] for n, (name, _) in enumerate(COMMON_NOTICES)}
    assert actual == expected | {-1: [], -2: ["LicenseRef-All-Rights-Reserved", "MIT"]}


def longest_notice(spdx_id: str) -> str:
    return max(
        (text for notice_id, text in COMMON_NOTICES if notice_id == spdx_id), key=len
    )


def test_distinguishes_related_licenses_versions_and_tags(spark):
    mpl_notice = longest_notice("MPL-2.0")
    cases = {
        longest_notice("GPL-3.0").replace("GNU General", "GNU Affero General"): [
            "AGPL-3.0"
        ],
        longest_notice("GPL-3.0").replace("GNU General", "GNU Lesser General"): [
            "LGPL-3.0"
        ],
        longest_notice("GPL-3.0").replace("version 3", "version 9"): [],
        f"{longest_notice('GPL-3.0')} {longest_notice('AGPL-3.0')}": [
            "AGPL-3.0",
            "GPL-3.0",
        ],
        mpl_notice.replace("2.0", "1.1"): ["MPL-1.1"],
        longest_notice("BSD-3-Clause").replace("the copyright holder", "Acme"): [
            "BSD-3-Clause"
        ],
        f"{longest_notice('MIT')} {longest_notice('ISC')}": ["ISC", "MIT"],
        "Photo: CC BY-NC-ND 4.0. Text: CC BY-NC-SA.": [
            "CC-BY-NC-ND-4.0",
            "LicenseRef-CC-BY-NC-SA",
        ],
        "https://creativecommons.org/licenses/by-sa/3.0/": ["CC-BY-SA-3.0"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "SPDX-License-Identifier: MIT\n" * 3000: ["MIT"],
    }
    results = scan_licenses(texts(spark, list(enumerate(cases)))).collect()
    assert {row.text: row.licenses for row in results} == cases


@pytest.mark.parametrize(
    "ending", [r"later version\.", r"with this \w+\.", r"version [\d.]+\]\]"]
)
def test_two_adjacent_notices_do_not_match_a_third_license(spark, ending):
    gpl_notices = [
        notice
        for notice in COMMON_NOTICES
        if "GPL" in notice[0] and re.search(f"{ending}$", notice[1])
    ]
    cases = {
        f"{a[1]} {b[1]}": sorted([a[0], b[0]]) for a, b in permutations(gpl_notices, 2)
    }
    assert len(cases) == 30
    results = scan_licenses(texts(spark, list(enumerate(cases)))).collect()
    assert {row.text: row.licenses for row in results} == cases


def test_containment_of_edited_full_notices_matches_brute_force(spark):
    rng, rows = random.Random(1), []
    spdx_ids = [
        "AGPL-3.0",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "ISC",
        "LGPL-2.1",
    ]
    notices = {spdx_id: longest_notice(spdx_id) for spdx_id in spdx_ids}
    for doc_id in range(70):
        words = re.findall(r"\[\[.*?\]\]|\S+", notices[spdx_ids[doc_id % 7]])
        for _ in range(doc_id % 6):
            words.insert(rng.randrange(len(words)), "inserted")
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9 * doc_id)} {' # '.join(words)} {generate_text(0, 9)}",
            )
        )
    for row in scan_licenses(texts(spark, rows), list(notices.items())).collect():
        notice_shingles = shingles(notices[spdx_ids[row.doc_id % 7]])
        containment = len(notice_shingles & shingles(row.text)) / len(notice_shingles)
        assert row.license_matches == [(spdx_ids[row.doc_id % 7], containment)]


def test_handles_large_template_set_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_BYTES", 0)
    templates = [(f"made-up-{n}", generate_text(n, 6)) for n in range(10_001)]
    rows = [(n, f"first {templates[n][1]} last") for n in (0, 5000, 10_000)] + [
        (-1, None)
    ]
    result_df = scan_licenses(
        texts(spark, rows), create_small_df(spark, templates, "a string, b string")
    )
    assert {row.doc_id: row.licenses for row in result_df.collect()} == {
        n: [f"made-up-{n}"] * (n >= 0) for n, _ in rows
    }


def test_band_count_is_minimal_for_target_miss_probability():
    bands = compute_required_bands(0.2, 2, 1e-3)
    assert (1 - 0.2**2) ** bands <= 1e-3 < (1 - 0.2**2) ** (bands - 1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(texts(spark, []), [("short", "two words")])
