"""Corpus operators against brute force, libraries and planted cases, on small texts made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from upkeep.llm import language_id, lattice_lm, line_runs, minhash_forest, mixing, piece_codec, projection_links, toxicity, url_filter, winnowing

DOCS = "doc_id long, text string, component_id string"  # the last column clashes with a result's name
ODD = [(900, None, "x"), (901, "", "x"), (902, " \n\t ", "x"), (903, "word", "x"), (904, "word", "x"), (904, "word", "x"), (905, "long " * 30_000, None)]


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shingles(text, size):
    w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())


def components(items, linked):
    low = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = prose(rng, rng.randint(5, 80)).split()
        for k in range(rng.choice([1, 1, 2, 4])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((i * 10 + k, " ".join(copy), "x"))
    rows += ODD
    sets = {i: shingles(t, 2) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in found)
    assert minhash_forest.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_links_in_a_crowd_of_like_documents_are_found(spark):
    rng = random.Random(13)
    template = prose(rng, 190, "abcdefghijklm")
    rows = []
    for i in range(400):
        if i % 2 == 0:
            shared = prose(rng, 3, "nopqrstuvwxyz")
        rows.append((i, f"{template} {shared} {prose(rng, 23, 'nopqrstuvwxyz')}", "x"))  # pairs are 0.81 alike, all others 0.78
    found = minhash_forest.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 16))
    x[500:] = x[rng.integers(0, 40, 200)] + rng.normal(size=(200, 16)) * 0.3
    x[10] = x[11]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = components(range(len(x)), np.argwhere(near).tolist())
    found = {r.vec_id: r for r in projection_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == near[i].sum() and found[i].component_id == low[i] for i in low)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_crowded_region_counts_each_pair_once(spark):
    rng = np.random.default_rng(3)
    x = np.ones(8) + rng.normal(size=(3500, 8)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = projection_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where((F.col("n_links") == 3499) & (F.col("component_id") == 0)).count() == 3500


def test_encoding_equals_the_library_and_decodes_back(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    texts = ["".join(rng.choice(" ▁abé.e1,\"'(日😀\n\tthing") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [t or "" for _, t, _ in ODD] + ["x" * 5000, "\x00", "<s></s>", "  two  spaces "]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(9999, None, "x")]
    found = {r.doc_id: r for r in piece_codec.decode(piece_codec.encode(spark.createDataFrame(rows, DOCS), model), model).collect()}
    for i, text in [*enumerate(texts), (9999, "")]:
        ids = library.encode(text, add_eos=True)
        assert found[i].ids == ids and found[i].decoded == library.decode(ids)


def test_line_runs_delete_later_copies_only(spark):
    rng = random.Random(5)
    own = [prose(rng, 12) for _ in range(40)]
    passage = [prose(rng, 20) for _ in range(3)]
    short = "all rights reserved"
    rows = [
        (1, "\n".join([own[0], *passage, own[1], short]), "x"),
        (2, "\n".join([own[2], *passage, "", own[3], short]), "x"),
        (3, "\n".join([passage[1], own[4]]), "x"),
        (4, "\n".join(passage), "x"),
        *ODD[:4],
    ]
    found = {r.doc_id: r for r in line_runs.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and found[1].removed_lines == 0
    assert found[2].text == "\n".join([own[2], "", own[3], short])
    assert [tuple(r) for r in found[2].removed_runs] == [(1, 3)]
    assert found[3].text == rows[2][1]  # twenty words are too few
    assert found[4].text == ""
    assert found[900].text is None and found[902].text == " \n\t "


def test_fingerprints_find_shared_passages(spark):
    rng = random.Random(6)
    shared = prose(rng, winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(i, f"{prose(rng, 30 + i)} {shared} {prose(rng, 40)}", "x") for i in range(20)] + ODD
    found = {r.doc_id: r for r in winnowing.fingerprints(spark.createDataFrame(rows, DOCS)).collect()}
    first = set(found[0].hashes)
    assert all(first & set(found[i].hashes) for i in range(20))
    assert found[900].hashes == [] and found[902].hashes == [] and len(found[903].hashes) == 1
    assert found[903].hashes == found[904].hashes
    assert all(p == sorted(p) for p in (found[i].positions for i in range(20)))


def test_edited_copies_stay_close(spark):
    rng = random.Random(7)
    rows = [(i * 3, prose(rng, 300)) for i in range(30)] + [(2000, None)]
    found = {r.doc_id: r for r in winnowing.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(0.6 < found[i * 3].near_edited < 0.9 and found[i * 3].near_next < 0.1 for i in range(29))
    assert found[2000].near_edited == 1.0 and found[2000].n_chars == 0


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(5, 50)), rng.choice("aaaab"), rng.choice(["en", "fr", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    goal = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("unseen", 5.0)], "source string, target double")
    mixed = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, {"lang": 0.0}, {"source": goal})
    weight = F.sum(F.col("mix_tokens") * F.col("mix_probability"))
    for margin, share in (("source", 1 / 2), ("lang", 1 / 3)):
        sums = [r[1] for r in mixed.groupBy(margin).agg(weight).collect()]
        assert np.allclose(np.array(sums) / sum(sums), share, atol=1e-3)
    sampled = mixed.where("mix_sampled").groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()
    assert abs(sampled[0].n - sampled[1].n) < 0.15 * sum(r.n for r in sampled)


def test_rare_source_repeats_and_thins_out_no_other(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, 40), "abcd"[i % 4]) for i in range(4000)] + [(4000, prose(rng, 40), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {"source": 0.5})
    sampled = {r.source: r.n for r in mixed.where("mix_sampled").groupBy("source").agg(F.count("*").alias("n")).collect()}
    due = 4001 / (4 * 1000**0.5 + 1)
    assert sampled[None] in (int(due), int(due) + 1)
    assert all(abs(sampled[s] - due * 1000**0.5) < 40 for s in "abcd")
    half = mixing.mix(docs, {"source": F.col("source")}, tokens=80_020)
    assert half.count() == 4001 and abs(half.where("mix_sampled").count() - 2000) < 150


def test_contradicting_targets_come_as_close_as_they_can(spark):
    rows = [(i, "one two three", *(("a", "en") if i % 3 else ("b", "fr"))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    sources = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double")
    langs = spark.createDataFrame([("en", 0.8), ("fr", 0.2)], "lang string, target double")
    mixed = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets={"source": sources, "lang": langs})
    due = {r.source: r.due for r in mixed.groupBy("source").agg(F.sum("mix_probability").alias("due")).collect()}
    # Shares in proportion to the geometric means of both targets: 0.4 ** 0.5 to 0.1 ** 0.5.
    assert np.allclose([due["a"], due["b"]], [200, 100], atol=0.1)
    gaps = mixed.first().mix_gaps
    assert np.allclose([gaps["source"], gaps["lang"]], [1 / 2 - 1 / 3, 0.8 - 2 / 3], atol=1e-3)


def test_toxicity_holds_on_unseen_misspellings(spark):
    # The insults are invented words.
    rng = random.Random(9)
    ends = ["", "s", "y", "ing", "ful", "ster", "ish"]
    rows, labels = [], []
    for i in range(900):
        words, toxic = prose(rng, 60).split(), i % 3 == 0
        if toxic:
            words[5] = "zworgul" + ends[i % (7 if i >= 600 else 4)]
            words[30] = "zworgul" + ends[i % (7 if i >= 600 else 4)]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    found = toxicity.toxicity(spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame(labels[:600], "doc_id long, toxic int")).collect()
    score = {r.doc_id: r.score for r in found}
    right = [(score[i] >= 0.5) == bool(labels[i][1]) for i in range(600, 900)]
    assert len(found) == len(rows) + len(ODD) and np.mean(right) > 0.95
    assert score[900] == score[901] == score[902] == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, 40, "abcdefg" if i % 2 else "mnopqrs"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "123 !", "one"), (902, "ABBA fade", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_language(docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i].nearest_lang == lang for i, _, lang in rows)
    assert found[900].lang == found[901].lang == "und" and found[902].nearest_lang == "one"
    untaught = language_id.identify_language(docs, docs.limit(0))
    assert untaught.where("nearest_lang = 'und'").count() == 203


def test_lattice_sums_all_segmentations(model):
    lattice = lattice_lm.Lattice(piece_codec.model_bytes(model))
    pieces = {int(h): w for h, w in zip(lattice.hashes, lattice.logs)}

    def slow(text):
        reach = [1.0]
        for j in range(1, len(text) + 1):
            total = reach[j - 1] * np.exp(lattice.byte * len(text[j - 1].encode()))
            for i in range(j):
                h = int(lattice._hash(np.array([list(map(ord, text[i:j]))], np.uint64), 0, j - i)[0])
                total += reach[i] * np.exp(pieces[h]) if h in pieces else 0
            reach.append(total)
        return np.log(reach[-1])

    texts = ["the", "nation", "naïve", "日本", "q"]
    assert np.allclose(lattice.log_sums(texts), [slow("▁" + t) for t in texts])


def test_likelihood_counts(spark, model):
    rows = [(1, "A b a"), (2, "b c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lattice_lm.document_likelihood(docs, F.col("doc_id") == 2, model).collect()}
    # Training tokens: a, b, a, end, end; three distinct.
    assert {r.train_tokens for r in found.values()} == {5}
    assert (found[2].n_tokens, found[2].n_known, found[2].held_out) == (3, 2, True)
    assert np.isclose(found[2].base_score, np.log10(2 / 9) + np.log10(1 / 9) + np.log10(3 / 9))
    assert found[3].n_tokens == 1 and found[1].score < found[3].score < 0


def test_url_verdicts(spark):
    pages = [
        (1, "http://A.good.org/x?q", '<a href="http://friend.net/">'), (2, "https://good.org/es/1#t", None), (3, "http://friend.net", '<a href="/p">'),
        (4, "http://casino.net/", ""), (5, "http://farm.net/a", '<a href="http://casino.net/1"><a href="//casino.net/2">'), (6, None, None), (7, "no scheme", None),
    ]
    rules = url_filter.rule_table(spark, [("org/", "allow"), ("good.org/es/", "block"), ("casino.net/", "block")])
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.good.org", "/x", "org/", "allow")
    assert (found[2].rule, found[2].verdict) == ("good.org/es/", "block")
    assert [found[i].verdict for i in (3, 4, 5, 6, 7)] == ["allow", "block", "block", "allow", "allow"]
    assert found[6].host == found[7].path == "" and found[4].rule == "casino.net/" and found[5].rule is None


def verdicts(spark, pages):
    rules = url_filter.rule_table(spark, [("org/", "allow"), ("wares.biz/", "block"), ("casino.net/", "block")])
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    return {r.page_id: r.verdict for r in judged.collect()}


def test_hosts_without_pages_start_distrust(spark):
    links = ["http://casino.net/", "//Shop.wares.biz/x", "http://plain.net/"]
    assert verdicts(spark, [(i, f"http://h{i}.net/", f'<a href="{link}">') for i, link in enumerate(links)]) == {0: "block", 1: "block", 2: "allow"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(30)] + [(30, "http://h30.net/", '<a href="http://casino.net/">')]
    assert set(verdicts(spark, pages).values()) == {"block"}


def plain_walk(links, seeds, steps=400):
    """Each node's share of the walks from ``seeds`` that follow ``links`` and start anew with a chance of 0.15."""
    leaving, state = {}, {}
    for a, _ in links:
        leaving[a] = leaving.get(a, 0) + 1
    for _ in range(steps):
        moved = {n: 0.15 * s for n, s in seeds.items()}
        for a, b in links:
            moved[b] = moved.get(b, 0) + 0.85 * state.get(a, 0) / leaving[a]
        state = moved
    return state


def test_trust_and_distrust_start_from_shares_of_judged_pages(spark):
    rng = random.Random(6)
    sites = ["a.org", "b.org", "c.com", "d.com", "e.net", "f.net", "g.net", "h.net"]
    pages, links, judged = [], [], {s: [] for s in sites}
    for i in range(120):
        site, folder = rng.choice(sites), rng.choice(["fr", "de", "de", "en"])
        to = [t for t in rng.sample(sites, 2) if t != site]
        pages.append((i, f"http://{site}/{folder}/{i}", "".join(f'<a href="http://{t}/">' for t in to)))
        links += [(site, t) for t in to]
        judged[site].append("allow" if site.endswith("org") or (site.endswith("com") and folder == "fr") else "block" if site.endswith("com") and folder == "de" else None)
    rules = url_filter.rule_table(spark, [("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block")])
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()

    def seeds(verdict):
        shares = {s: v.count(verdict) / len(v) for s, v in judged.items()}
        return {s: x / sum(shares.values()) for s, x in shares.items()}

    trust, distrust = plain_walk(links, seeds("allow")), plain_walk([(b, a) for a, b in links], seeds("block"))
    assert len(found) == len(pages)
    for r in found:
        assert r.trust == pytest.approx(trust[r.host], abs=1e-3) and r.distrust == pytest.approx(distrust[r.host], abs=1e-3)
        if r.rule is None:
            assert r.verdict == ("block" if r.distrust > url_filter.MARGIN * r.trust else "allow")


def test_encoding_stage_has_one_python_step_in_a_task(spark):
    docs = spark.createDataFrame([(1, "en", "web", "two words"), (2, "en", "web", None)], "doc_id long, lang string, source string, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert [(r.doc_id, r.decoded) for r in encoded.orderBy("doc_id").collect()] == [(1, "two words"), (2, "")]
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
