"""Periodic runs, the dataset manifest and license notices on small odd rows."""

import hashlib
import random
import re

import pytest

from stagewise.llm.license_rules import GRANT, LICENSES, MENTION, license_rules
from stagewise.llm.licenses import find_licenses, license_score
from stagewise.llm.merkle import build_manifest, leaf_digest, verify_documents
from stagewise.llm.periodic_runs import find_periodic_runs
from tests.conftest import bag

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, runs string, words string, leaf string"


def _docs(spark, rows):
    """Documents with columns named like those that the operators use inside."""
    made = [(i, text, source, "en", len(text or ""), "x", "y", "z") for i, text, source in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(3)


# Periodic runs --------------------------------------------------------------------------


def _plain_runs(words):
    """All runs, by trying every period from the smallest on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            known = any(s <= i and i + length <= s + n and q % p == 0 for s, n, p in found)
            if j > i and length >= max(6, 4 * q) and not known:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive_text(seed):
    """Made-up text over few words, with copied stretches inside copied stretches."""
    draw = random.Random(seed)
    words = [draw.choice("ab") for _ in range(draw.randrange(40))]
    for _ in range(4):
        at = draw.randrange(len(words) + 1)
        piece = words[at : at + draw.randrange(1, 9)] or ["É"]
        words[at:at] = piece * draw.randrange(1, 8)
    return draw.choice([" ", "\t", " \n"]).join(words)


def test_runs_equal_those_found_by_trying_every_period(spark):
    rows = [(i, _repetitive_text(i), "s") for i in range(300)]
    rows += [(1000, None, "s"), (1001, "", "s"), (1002, " \x0b ", None), (None, "no " * 9, "s"), (1003, "a " * 30_000, "s")]
    rows += [(1004, "The the " * 3 + "the", "s"), (7, _repetitive_text(7), "s")]
    got = find_periodic_runs(_docs(spark, rows)).collect()
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if i == 1003 else _plain_runs(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected.append((i, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert bag(got) == bag(expected)
    assert find_periodic_runs(_docs(spark, [])).collect() == []


# The manifest ---------------------------------------------------------------------------


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_root(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def _plain_leaf(i, text, source):
    fields = (i, source, "en", len(text or ""), text)
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def test_manifest_has_the_root_of_a_plain_tree_and_finds_changes(spark):
    rows = [(i * 3_000 - 70_000, f"Text É {i}", "hot") for i in range(300)]
    rows += [(i, None if i % 2 else "", None) for i in range(17)] + [(5, "alone", "single"), (6, "x", "É"), (7, "x", "Z")]
    docs = _docs(spark, rows)
    manifest = build_manifest(docs)
    subroots = []
    for source in (None, "Z", "hot", "single", "É"):
        subroots.append(_plain_root([_plain_leaf(*r) for r in sorted((r for r in rows if r[2] == source), key=lambda r: r[0])]))
    root = _plain_root(subroots)
    same = verify_documents(docs, manifest).collect()
    assert len(same) == len(rows)
    assert all(r.verified and r.root == r.folded_root == root for r in same)
    assert {r.leaf for r in same} == {_plain_leaf(*r) for r in rows}
    changed = [(i, "edited" if i == 5 else text, source) for i, text, source in rows] + [(None, "new", "hot"), (99, "new", "hot")]
    found = verify_documents(_docs(spark, changed), manifest).where("not verified").collect()
    assert bag((r.doc_id, r.root) for r in found) == bag([(5, root), (5, root), (None, None), (99, None)])


def test_manifest_of_repeated_single_and_no_rows(spark):
    one = _docs(spark, [(1, "a", "s"), (1, "a", "s")])
    checked = verify_documents(one, build_manifest(one)).collect()
    leaf = one.select(leaf_digest()).first()[0]
    assert [(r.verified, r.root, r.siblings_sha256) for r in checked] == [(True, leaf, _digest())] * 2
    differing = _docs(spark, [(1, "a", "s"), (1, "b", "s"), (2, "c", "s")])
    assert verify_documents(differing, build_manifest(differing)).where("verified").count() == 2
    none = _docs(spark, [])
    assert verify_documents(none, build_manifest(none)).collect() == []
    assert verify_documents(one, build_manifest(none)).where("verified").count() == 0


# Licenses -------------------------------------------------------------------------------

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": (["apache"], ["apache-2.0"]),
    "This work is licensed under the GNU General Public License, version 3.": (["gpl"], ["gpl-3.0"]),
    "under GNU General Public License version 2, or (at your option) any later version": (["gpl"], ["gpl-2.0-or-later"]),
    "Licensed under CC BY-NC 4.0.": (["cc-by"], ["cc-by-nc-4.0"]),
    "mit license MIT-License": (["mit", "mit"], ["mit", "mit"]),
    "SPDX-License-Identifier: BSD-3-Clause": ([], ["bsd-3-clause"]),
    "see https://creativecommons.org/licenses/by-sa/4.0/": ([], ["cc-by-sa-4.0"]),
    "the permit licenses mit, lizenz; gnus and apaches": ([], []),
}


def test_notices_are_labelled_once_by_their_closest_rule(spark):
    rows = [(i, text, "s") for i, text in enumerate(NOTICES)]
    got = {r.doc_id: r for r in find_licenses(_docs(spark, rows)).collect()}
    for (i, text, _), (phrases, labels) in zip(rows, NOTICES.values(), strict=True):
        found = got[i].detections
        assert [d.label for d in found if d.is_phrase] == phrases, text
        assert [d.label for d in found if d.kept] == labels, text


def test_license_places_count_words_in_long_and_odd_texts(spark):
    long = "wörd, " * 40_000 + "mit license " * 3_000
    rows = [(1, long, "s"), (2, None, "s"), (3, " .. ", "s"), (None, "Apache License", "s"), (4, "(MIT License)", "s"), (4, "(MIT License)", "s")]
    found = find_licenses(_docs(spark, rows))
    got = found.select("doc_id", "n_words", "detections", license_score(found.detections).alias("score")).collect()
    texts = {r.doc_id: r for r in got}
    assert len(got) == 6
    assert texts[1].n_words == 46_000
    assert [d.start for d in texts[1].detections if d.is_phrase] == list(range(40_000, 46_000, 2))
    assert (texts[2].n_words, texts[2].detections, texts[2].score) == (0, [], 0.0)
    assert (texts[3].n_words, texts[3].detections) == (0, [])
    assert texts[None].detections[0].label == "apache"
    assert 0 < texts[4].score <= 1
    assert find_licenses(_docs(spark, [])).collect() == []


@pytest.mark.parametrize("kind", [MENTION, GRANT])
def test_rules_match_only_texts_with_their_keyword(kind):
    rules = [r for r in license_rules() if r.kind == kind]
    assert {r.label for r in rules} <= set(LICENSES)
    assert all(len(r.keyword) >= 3 and re.compile(r.pattern) for r in rules)
