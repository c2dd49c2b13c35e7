"""URL rules, packing, toxicity, leaks, language model, licences and languages on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from carecohort.llm import decontamination, language_id, language_model, license_scan, packing, toxicity, url_filter, words
from carecohort.session import checkpoint_dir
from tests.conftest import data_root
from tests.llm.conftest import ODD


def test_longest_rule_wins(spark):
    urls = {
        "https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", "com/de/", "block"),
        "http://x.spam-farm.example.net/a": ("x.spam-farm.example.net", "/a", None, "block"),
        "http://com": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))


def test_cascade_is_exact_over_its_universe():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    inside, outside = keys[:500], keys[500:]
    cascade = url_filter.BloomCascade(probes=1)
    cascade.add_level(inside)
    now, other = outside[cascade.passes(outside, 0)], inside
    while len(now):
        cascade.add_level(now)
        now, other = other[cascade.passes(other, len(cascade.levels) - 1)], now
    assert len(cascade.levels) > 2
    assert cascade.contains(inside).all() and not cascade.contains(outside).any()


def test_parts_encoded_together_equal_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", " \n", "a", "foo", "12", ".", ",", "!?", "'s", " 's", "<|endoftext|>", "é", "…", "--", "\u3000", "\t", "x.", "\u00a0", "日本"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)]
    ids, counts = packing.token_ids(pa.array(texts), path)
    want = [found.ids for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(found) for found in want] and ids.tolist() == [i for found in want for i in found]


def test_packing_round_trip(make_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(k, "Été  of  the\n\n day 's " * (k * 9)) for k in range(60)] + ODD
    pieces = packing.pack_pieces(packing.token_pieces(make_docs(rows), path, with_ids=True), island_pieces=40).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert np.concatenate(own.ids.to_list()).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 3


def test_matrix_powers_give_the_marginals_of_a_full_pass():
    field = toxicity.ToxicField(np.array([5], np.uint64), np.array([3.0]), -2.0, np.array([[0.2, -0.5], [-0.3, 0.7]]), 0.0)
    labels = [-1, -1, 0, -1, 0, -1]
    chains = np.array(np.meshgrid(*[[0, 1]] * len(labels))).reshape(len(labels), -1).T
    score = np.array([sum(field.moves[a, b] for a, b in zip([0, *c], c)) + sum((field.bias + (3.0 if w == 0 else 0.0)) * y for w, y in zip(labels, c)) for c in chains])
    weight = np.exp(score) / np.exp(score).sum()
    want = [weight[chains[:, k] == 1].sum() for k in (2, 4)]
    assert np.allclose(field.marginals(np.array([2, 4]), np.array([0, 0]), len(labels)), want)


def test_toxic_words_are_found_with_their_offsets(spark, make_docs):
    rng = np.random.default_rng(2)
    plain = [["".join(chr(97 + int(d)) for d in str(n)) for n in rng.integers(100, 400, 30)] for _ in range(300)]
    for k in range(0, 300, 3):  # an invented insult stands for toxic language
        plain[k][k % 29] = "Zorgface!"
    docs = make_docs([(k, " ".join(w)) for k, w in enumerate(plain)] + ODD)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_texts(docs, toxicity.toxicity_model(docs, labels)).collect()}
    assert all((got[k]["score"] >= 0.5) == (k % 3 == 0) for k in range(300)) and len(got) == 305
    span = got[3]["spans"][0]
    assert " ".join(plain[3])[span["start"] : span["start"] + span["length"]] == "Zorgface"
    none = toxicity.toxicity_model(docs, labels.limit(0))
    assert toxicity.score_texts(docs, none).where("score = 0").count() == 305


def test_spans_count_characters(make_docs):
    insult = words.split_words(pa.array(["grumpföté"]), between=words.NOT_LETTERS).hashes  # an invented word
    field = toxicity.ToxicField(insult, np.array([9.0]), -2.0, np.zeros((2, 2)), 0.0)
    texts = {1: "Été à Grumpföté", 2: "grumpföté, déjà", 3: "ça"}
    got = {r["doc_id"]: r["spans"] for r in toxicity.score_texts(make_docs(list(texts.items())), field).collect()}
    assert [texts[k][s["start"] :][: s["length"]] for k in (1, 2) for s in got[k]] == ["Grumpföté", "grumpföté"]
    assert got[1][0]["length"] == got[2][0]["length"] == 9 and not got[3]


def test_words_of_few_toxic_documents_are_found(spark, make_docs):
    rng = np.random.default_rng(3)
    plain = [["".join(chr(97 + int(d)) for d in str(n)) for n in rng.integers(100, 400, 30)] for _ in range(400)]
    insults = {k: "Zorgface" if k % 10 == 0 else "Grumpföt" for k in range(400) if k % 10 == 0 or k % 40 == 5}
    for k, word in insults.items():  # invented insults, one of them in ten documents only, stand for toxic language
        plain[k][k % 29] = word
    for k in range(1, 400, 50):  # a passage that many toxic documents share doesn't make its words toxic
        plain[k][:3], insults[k] = ["shared", "harmless", "passage"], ""
    docs = make_docs([(k, " ".join(w)) for k, w in enumerate(plain)] + [(1000, "shared harmless passage")])
    labels = spark.createDataFrame([(k, int(k in insults)) for k in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, toxicity.toxicity_model(docs, labels)).collect()}
    assert {k for k, score in scores.items() if score >= 0.5} == {k for k, word in insults.items() if word}


def test_edited_items_are_found(spark, make_docs):
    item = "which of these seven rivers crosses the old border twice before it reaches the northern salt lake near Verlund"
    items = spark.createDataFrame([(1, item), (2, None), (3, "ab cd"), (4, "")], "item_id long, text string")
    changed = item.replace("old", "ancient").replace("salt ", "")
    filler = "some quite ordinary words about nothing in particular stand here " * 20
    docs = make_docs([(1, filler), (2, f"{filler}{item.upper()}! {filler}"), (3, filler + changed), (4, "which of these rivers is the longest"), *ODD])
    assert {(r["doc_id"], r["item"]) for r in decontamination.find_leaks(docs, items).collect()} == {(2, 1), (3, 1)}


def _best_alignment(text: list[str], item: list[str]) -> int:
    """Smith-Waterman over two whole word lists: 1 for a match, -1 for a changed, added or missing word."""
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        new = [0]
        for k, other in enumerate(text):
            new.append(max(0, row[k] + (1 if word == other else -1), row[k + 1] - 1, new[k] - 1))
        row, best = new, max(best, *new)
    return best


def test_leaks_equal_alignment_of_whole_texts(spark, make_docs):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{k}" for k in range(40)]
    drawn = lambda n: rng.choice(vocabulary, n, p=np.arange(40, 0, -1) / 820).tolist()  # noise with many common runs
    items = {k: drawn(int(rng.integers(12, 60))) for k in range(12)}
    texts = {900: [], 901: ["w1"]}
    for k in range(150):
        copy = list(items[k % 12])
        for _ in range(int(rng.integers(0, len(copy) // 3))):  # change, drop or add a word
            at, kind = int(rng.integers(0, len(copy))), int(rng.integers(0, 3))
            copy[at : at + (kind < 2)] = [] if kind == 1 else drawn(1)
        texts[k] = drawn(int(rng.integers(0, 90))) + copy + drawn(int(rng.integers(0, 90)))
    scores = {(d, i): _best_alignment(text, item) / len(item) for d, text in texts.items() if text for i, item in items.items()}
    want = {pair: score for pair, score in scores.items() if score >= 0.6}
    assert 50 < len(want) < len(scores) / 4
    asked = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    docs = make_docs([(d, " ".join(text)) for d, text in texts.items()])
    # Unrelated texts change which words are rare, and so the seeds, but no match.
    more = make_docs([(5000 + k, " ".join(vocabulary[-6:] * 40)) for k in range(50)])
    for corpus in (docs, docs.union(more)):
        got = {(r["doc_id"], r["item"]): r["score"] for r in decontamination.find_leaks(corpus, asked).where("doc_id < 5000").collect()}
        assert got == pytest.approx(want)


def test_model_scores_sum_to_one_and_count_tokens(make_docs):
    docs = make_docs([(k, "a b a c " * 5 + f"rare{k}") for k in range(40)] + ODD)
    model = language_model.fit_language_model(docs)
    words = model.words.toPandas()
    gains = {r["key"]: r["gain"] for r in model.gains.where("n is null").collect()}
    keys = language_model.pair_keys(*np.meshgrid(*[words["word"].to_numpy().view(np.uint64)] * 2, indexing="ij")).view(np.int64)
    moves = words["chance"].to_numpy() * 10 ** np.vectorize(lambda key: gains.get(key, 0.0))(keys)
    assert np.allclose(words["weight"] * (moves.sum(1) + 10**model.unseen), 1)
    got = {r["doc_id"]: r for r in language_model.score_texts(make_docs([(1, "A b never"), (2, None)]), model).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[2]["n_tokens"], got[2]["n_known"]) == (4, 3, 1, 1)
    smooth = model.train_tokens + 0.5 * (model.distinct + 1)
    assert got[2]["base_score"] == pytest.approx(np.log10(45.5 / smooth))
    empty = language_model.fit_language_model(docs.limit(0))
    assert language_model.score_texts(docs, empty).count() == 45


def test_model_tells_rare_contexts_apart(make_docs):
    docs = make_docs([(k, "a b a c " * 20 + f"left{k // 2} right{k // 2}") for k in range(80)])
    model = language_model.fit_language_model(docs)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(make_docs([(1, "left7 right7"), (2, "left7 right8")]), model).collect()}
    assert got[1] > got[2] + 1


def test_model_of_many_pairs_is_stored_in_less_space_than_its_texts(spark, make_docs):
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(f"word{w}" for w in rng.integers(0, 3000, 500))) for k in range(400)]
    folder = checkpoint_dir(spark).removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    language_model.fit_language_model(make_docs(rows))
    assert 0 < stored() - before < sum(len(text) for _, text in rows)


def test_rare_words_are_scored_like_common_ones(make_docs, monkeypatch):
    docs = make_docs([(k, "a b a c " * 20 + f"left{k // 2} right{k // 2} b only{k}") for k in range(80)] + ODD)
    asked = docs.union(make_docs([(None, "left7 right8 never a"), (1000, "never never only3")]))

    def scores():
        found = language_model.score_texts(asked, language_model.fit_language_model(docs)).collect()
        return sorted((tuple(r) for r in found), key=lambda r: (r[0] is None, r[0]))

    want = scores()
    monkeypatch.setattr(language_model, "COMMON_SHARE", 1e-2)
    monkeypatch.setattr(language_model, "PART_TOKENS", 1000)
    got = scores()
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in want])


def test_licences_with_changes(make_docs):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = make_docs([(1, f"Été. {notice} More words. {notice}"), (2, "this work is licenced under the GNU General Public License, version 3."), (3, "the version under work"), *ODD])
    got = sorted(tuple(r) for r in license_scan.scan_licenses(docs).collect())
    assert [(r[0], r[1]) for r in got] == [(1, "Apache-2.0"), (1, "Apache-2.0"), (2, "GPL-3.0")]
    assert got[0][3:] == (5, len(notice)) and got[2][2] == pytest.approx(11 / 12)


def test_licences_are_told_apart(make_docs):
    notices = {
        "Released under the BSD License.": "BSD",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "released under the terms of the Mozilla Public License, version 2.0": "MPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Released under the Fernmoor License.": None,  # made up for the test
        license_scan.TEXTS["BSD-3-Clause"][0].translate({123: None, 125: None}): "BSD-3-Clause",
        license_scan.TEXTS["ISC"][0].translate({123: None, 125: None}): "ISC",
    }
    docs = make_docs([(k, f"Some words. {text} More words.") for k, text in enumerate(notices)])
    docs = docs.union(make_docs([(50, "This is it. Licensed under CC BY 4.0. Licensed under CC BY 4.0.")]))
    found = license_scan.scan_licenses(docs).collect()
    assert sorted((r["start"], r["length"]) for r in found if r["doc_id"] == 50) == [(12, 25), (38, 25)]
    got = sorted((r["doc_id"], r["license"]) for r in found if r["doc_id"] != 50)
    assert got == [(k, name) for k, name in enumerate(notices.values()) if name]


def test_patience_alignment_recurses_into_gaps():
    assert license_scan.align([1, 2, 9, 3, 4, 3, 5], [1, 2, 3, 4, 7, 3, 5]) == [(0, 0), (1, 1), (3, 2), (4, 3), (5, 5), (6, 6)]


def test_languages_held_out(spark):
    got = language_id.document_languages(spark, f"{data_root()}/sf0.01")
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = got.where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right > 0.95


def test_texts_without_letters_have_no_language(make_docs):
    model = language_id.train(make_docs([(1, "the cat and the dog"), (2, "der Hund und die Katze")]).selectExpr("text", "if(doc_id = 1, 'en', 'de') lang").toArrow())
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(make_docs([(1, "the dog"), (2, "und der"), *ODD[:4]]), model).collect()}
    assert got == {1: "en", 2: "de", 900: "und", 901: "und", 902: "und", 903: "und"}


def test_word_hashes_do_not_depend_on_place_or_chunk():
    import pyarrow as pa

    texts = ["one two  three", None, "\ntwo", "three one" * 5]
    whole = words.split_words(pa.array(texts))
    apart = [words.split_words(pa.array([t], pa.string())) for t in texts]
    assert whole.hashes.tolist() == [h for w in apart for h in w.hashes.tolist()]
    assert whole.counts.tolist() == [3, 0, 1, 6]
