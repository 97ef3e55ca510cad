"""Passage removal, benchmark spans and near-duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import passages
from cohortlens.llm.decontamination import benchmark_spans
from cohortlens.llm.near_duplicates import _odd_cells, near_duplicate_groups
from cohortlens.llm.passages import without_repeats
from llm.texts import documents_frame, made_up_documents


@pytest.mark.parametrize("n, common", [(13, 10_000), (3, 10_000), (13, 2), (3, 2)])
def test_repeated_passages(spark, monkeypatch, n, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rows = made_up_documents()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", x or "") for i, x in rows}
    first: dict = {}
    for i in sorted(words):
        for at in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][at:at + n]), i)
    kept = {}
    for i, own in words.items():
        gone = {at + j for at in range(len(own) - n + 1) if first[tuple(own[at:at + n])] < i for j in range(n)}
        kept[i] = [w for j, w in enumerate(own) if j not in gone], len(own), len(gone)
    found = without_repeats(documents_frame(spark, rows), min_words=n).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        assert (re.findall(r"[^\x20\x09-\x0D]+", row.kept_text or ""), row.n_words, row.n_removed) == kept[row.doc_id]
        if not row.n_removed:
            assert row.kept_text == texts[row.doc_id]


def test_runs_around_a_common_phrase_meet_only_their_equals():
    words = np.arange(100, 140, dtype=np.uint64)
    series = np.array([7, 9], np.uint64), np.array([0, 0]), np.array([2, 20]), np.array([3, 4])
    anchors, texts, starts, runs = passages._singly(words, np.array([7], np.uint64), 13, *series)
    assert starts.tolist() == [2, 3, 4, 20] and runs.tolist() == [1, 1, 1, 4] and texts.tolist() == [0] * 4
    assert len(set(anchors.tolist())) == 4 and anchors[3] == 9


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_benchmark_spans(spark, block_bytes):
    rows = made_up_documents(2)
    long = [x for _, x in rows if x and len(x.split()) > 40]
    items = [(1, " ".join(long[0].split()[3:20]).upper()), (2, "ka n"), (3, None), (4, ""), (5, long[1]), (5, long[1]), (6, "one"),
             (7, "to to to to to to to to to to to"), (None, " ".join(long[2].split()[:15]))]

    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_spans(documents_frame(spark, rows), benchmark, block_bytes=block_bytes).collect()}
    assert len(found) == len(rows)
    for i, x in rows:
        own, hit, held = words(x), set(), set()
        for item, y in items:
            all_words = words(y)
            n = min(10, len(all_words))
            windows = {tuple(all_words[a:a + n]) for a in range(len(all_words) - n + 1)} if n else set()
            for at in range(len(own) - n + 1 if n else 0):
                if tuple(own[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    held |= {item} - {None}
        row = found[i]
        assert row.n_words == len(own)
        assert {j for a, b in row.spans for j in range(a, b)} == hit
        assert sum(b - a for a, b in row.spans) == len(hit)
        assert set(row["items"]) == held and len(row["items"]) == len(held)


def _sets(x: str | None) -> Counter:
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    n = min(5, len(own))
    return Counter(tuple(own[i:i + n]) for i in range(len(own) - n + 1)) if n else Counter()


def test_near_duplicate_groups(spark):
    rows = made_up_documents(3, 90)
    sets = {i: _sets(x) for i, x in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values()):
                low, high = sorted((group[a], group[b]))
                group = {i: low if x == high else x for i, x in group.items()}
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents_frame(spark, rows)).collect()}
    assert found == group
    assert len(set(group.values())) < len(group) - 10


def test_near_duplicates_among_many_texts_of_one_template(spark):
    template = " ".join(f"common{i}" for i in range(60))
    texts = [f"{template} " + " ".join(f"own{i}x{j}" for j in range(12)) for i in range(200)]
    rows = list(enumerate([*texts, f"{texts[70]} more"]))
    # With one row a band, most texts share their bands with many others.
    found = {r.doc_id: r.class_id for r in near_duplicate_groups(documents_frame(spark, rows), bands=4, rows=1).collect()}
    assert found == {i: 70 if i == 200 else i for i, _ in rows}


def test_tables_without_rows(spark):
    none = documents_frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert without_repeats(none).count() == benchmark_spans(none, benchmark).count() == near_duplicate_groups(none).count() == 0
    some = documents_frame(spark, made_up_documents())
    assert benchmark_spans(some, benchmark).filter("size(spans) > 0").count() == 0


def test_sketches_never_differ_in_more_cells_than_the_sets_in_elements():
    random = np.random.default_rng(3)
    sizes = [0, 1, 40, 300, 5000]
    elements = [random.integers(0, 2**64, size, np.uint64) for size in sizes]
    elements += [np.r_[own[: len(own) * 9 // 10], random.integers(0, 2**64, len(own) // 10, np.uint64)] for own in elements]
    bits = _odd_cells(np.concatenate(elements), np.r_[0, np.cumsum([len(own) for own in elements])])
    for i, one in enumerate(elements):
        for j, two in enumerate(elements):
            differing = sum(int(cell).bit_count() for cell in (bits[i] ^ bits[j]).view(np.uint64))
            assert differing <= len(np.setxor1d(one, two))
