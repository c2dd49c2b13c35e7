"""Exact, near and substring duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort.llm.components import connected_components
from carecohort.llm.exact_dedup import build_directory, exact_duplicates
from carecohort.llm.near_duplicates import index_keys, near_duplicate_groups
from carecohort.llm.substring_dedup import COVER, PERIOD, remove_repeats
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(seed: int, count: int, words: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in rng.integers(0, 5000, words)) for _ in range(count)]


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.shiftleft(F.length(text) % 3, 62)], ids=["spread", "colliding"])
def test_exact_copies(make_docs, key):
    rows = [(5, "a  b"), (3, "a b"), (9, "a\tb"), (4, "c d"), (8, "a b "), *ODD, (906, "")]
    got = {r["doc_id"]: r for r in exact_duplicates(make_docs(rows), key=key, bucket_keys=2).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {5: 3, 3: 3, 9: 3, 4: 4, 8: 8, 900: 900, 901: 900, 902: 902, 903: 903, 904: 904, 906: 900}
    assert got[9]["group_size"] == 3 and not got[9]["kept"]
    assert got[5]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()


def test_exact_copies_of_an_empty_table(make_docs):
    assert exact_duplicates(make_docs([(1, "a")]).limit(0)).count() == 0


def test_directory_splits_overfull_buckets():
    depth, buckets = build_directory({0b000: 5, 0b001: 5, 0b100: 1, 0b111: 1}, 5, max_depth=3)
    assert depth == 3 and len(buckets) == 8
    assert buckets[0] != buckets[1] and len(set(buckets[4:])) == 1


def links_by_brute_force(rows, width, least):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= least * len(a | b) and group[i] > group[j]:
                    group[i] = group[j]
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("width", "least"), [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(make_docs, width, least):
    rng = np.random.default_rng(1)
    rows = []
    for k, text in enumerate(random_texts(2, 12, 120) + random_texts(3, 8, 12)):
        size = len(text.split())
        rows += [(k * 20 + c, edited(text, rng.integers(0, size, c).tolist())) for c in range(6)]
    shared = random_texts(4, 1, 60)[0]
    rows += [(500 + k, f"{shared} {own}") for k, own in enumerate(random_texts(5, 15, 40))]
    rows += [*ODD, (910, "only two"), (911, "Only TWO"), (912, rows[0][1])]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(make_docs(rows), width, least).collect()}
    assert got == links_by_brute_force(rows, width, least)


@pytest.mark.parametrize("least", [80, 90])
@pytest.mark.parametrize("size", [3, 12, 40, 120, 400])
def test_sets_with_nothing_in_common_share_no_key(size, least):
    hashes = np.random.default_rng(size).integers(0, 2**63, 2000 * size).astype(np.uint64)
    keys, sets = index_keys(hashes, np.repeat(np.arange(2000), size), 2000, least)
    once = np.unique(np.stack([keys, sets.astype(np.uint64)]), axis=1)[0]
    assert len(np.unique(once)) == len(once) and len(np.unique(sets)) == 2000


@pytest.mark.parametrize("least", [80, 90])
def test_similar_sets_always_share_a_key(least):
    rng = np.random.default_rng(least)
    for size in [*range(1, 60), 100, 300, 900]:
        for _ in range(30):
            # As many shingles only in the one and only in the other set as the similarity allows.
            apart = rng.integers(0, size * (100 - least) // least + 1)
            pool = rng.integers(0, 2**63, size + apart).astype(np.uint64)
            own = rng.integers(0, apart + 1)
            one, other = pool[: size - own + apart] if own == 0 else pool[own:], pool[: len(pool) - (apart - own)]
            if 100 * len(np.intersect1d(one, other)) < least * len(np.union1d(one, other)):
                continue
            keys, sets = index_keys(np.concatenate([one, other]), np.repeat([0, 1], [len(one), len(other)]), 2, least)
            assert len(np.intersect1d(keys[sets == 0], keys[sets == 1]))


def test_texts_kept_for_near_copies_are_compact(spark, make_docs, monkeypatch, tmp_path):
    # Made-up texts; one word differs.
    words = [f"word{i}" for i in range(200)]
    monkeypatch.setattr("carecohort.llm.tables.new_output_dir", lambda _, name: f"{tmp_path}/{name}/{uuid.uuid4().hex}")
    near_duplicate_groups(make_docs([(1, " ".join(words)), (2, " ".join([*words[:-1], "other"]))]))
    for name in ("near-texts", "near-profiles"):
        files = list(tmp_path.glob(f"{name}/*/*.parquet"))
        assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_components_with_many_links_a_node(spark):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 40, (200, 2)) * 5 + rng.integers(0, 5, 200)[:, None]]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert got == root


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 120)}}


def test_every_distance_lies_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_match_brute_force(make_docs):
    passage, *others = [t.split() for t in random_texts(6, 12, 90)]
    rows = [(k, " ".join(own[: k * 3] + passage[k : k + 45 + 2 * k] + own[k * 3 :])) for k, own in enumerate(others)]
    rows += [(50, rows[4][1]), (51, rows[5][1].replace(" ", "\n ")), *ODD]
    want, seen = {}, {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        cut = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                cut |= set(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words) if k not in cut)
        want[i] = (len(words), len(cut), hashlib.sha256(left.encode()).hexdigest())
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in remove_repeats(make_docs(rows)).collect()} == want
