from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from goldleaf.llm.components import connected_components
from goldleaf.llm.similar_texts import first_of_each_group, linked_sets, similar_groups

from .conftest import by_id


def shingles(text: str | None, size: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def components(nodes: list, links: list) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute(texts: list, size: int, percent: int) -> dict:
    sets = [shingles(t, size) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    return {i: (len(sets[i]), root) for i, root in components(list(range(len(texts))), links).items()}


def varied_copies(seed: int) -> list[str | None]:
    """Invented texts with edited copies around the limits of similarity, some of them chains."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    common = pick.choices(words, k=60)
    out: list[str | None] = [None, "", "A b", "a B", "a b c"]
    for length in (5, 12, 30, 90, 190, 205, 230, 600):
        text = pick.choices(words, k=length)
        for edits in range(7):
            changed = list(text)
            for _ in range(edits * max(1, length // 100)):
                changed[pick.randrange(length)] = pick.choice(words)
            out.append(" ".join(changed))
            text = changed if edits % 2 else text
        out.append(" ".join(common + text[:20]))
    return out


@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2), (3, 90, 3)])
def test_groups_agree_with_comparing_all_pairs(spark, size, percent, seed):
    texts = varied_copies(seed)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(similar_groups(df, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == brute(texts, size, percent)


def test_fields_in_blocks_give_the_same_groups(spark):
    texts = varied_copies(4)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(similar_groups(df, 3, 90, block=300))
    assert {i: r["component_id"] for i, r in got.items()} == {i: r[1] for i, r in brute(texts, 3, 90).items()}


def test_odd_documents(docs, no_docs, texts):
    got = by_id(similar_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == brute(texts, 5, 80)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in got.values()}
    assert similar_groups(no_docs).count() == 0


def test_searches_agree_with_comparing_all_sets():
    pick = random.Random(9)
    for percent in (60, 90):
        base = [pick.sample(range(400), 60) for _ in range(6)]
        sets = [np.array(sorted(set(pick.sample(b, 60 - k) + pick.sample(range(400), k))), np.uint64)
                for b in base for k in (0, 1, 2, 4, 9)]
        plain = [set(s.tolist()) for s in sets]
        want = components(list(range(len(sets))), [(a, b) for a, b in combinations(range(len(sets)), 2) if
                          100 * len(plain[a] & plain[b]) >= percent * len(plain[a] | plain[b])])
        assert components(list(range(len(sets))), list(linked_sets(sets, percent))) == want


def test_components_of_random_links(spark):
    pick = random.Random(11)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    got = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    want = components(list(range(461)), links)
    assert {n: r["component"] for n, r in got.items()} == {n: c for n, c in want.items() if n != c}
