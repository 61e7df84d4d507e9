"""Periodic runs, spelling variants and license notices against brute force, on texts made up for the tests."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from upkeep.llm import license_scan, line_runs, periodic_runs, queries, spelling_variants, toxicity

DOCS = "doc_id long, text string, runs string, notices string, word string"  # the last three clash with added names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "r", "n", "w") for i, t in enumerate(texts)], DOCS)


def runs_by_trial(words, min_words=6, min_repeats=4):
    """Every maximal stretch per period; the smallest period that gives a stretch is the run's."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        equal = [a == b for a, b in zip(words, words[period:])]
        for stretch in re.finditer("1+", "".join("01"[e] for e in equal)):
            run = (stretch.start(), stretch.end() - stretch.start() + period)
            if run[1] >= max(min_words, min_repeats * period):
                found.setdefault(run, period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_trial(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "Go go Go go Go go Go go", "a\x0bb " * 9, "  x " * 5, "la " * 40_000]
    for _ in range(300):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdef") for _ in range(rng.randint(1, 60))]
        at = rng.randrange(len(words))
        words[at:at] = words[at : at + rng.randint(1, 9)] * rng.randint(0, 7)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[-5:]
    found = periodic_runs.periodic_runs(docs(spark, texts), keep=("doc_id", "runs")).collect()
    assert len(found) == len(texts) and found[0].collapsed is None
    for r in found:
        words = re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id] or "")
        expected = runs_by_trial(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(words)
        assert (r.collapsed or "") == collapsed_by_trial(words, expected)


def test_periodic_runs_digest_names_the_fullest_run(spark):
    text = "x " + "a b " * 5 + "y " + "c " * 7 + "z " + "d " * 7
    row = queries.periodic_run_digests(docs(spark, [text])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 12, 7, 1, 7000)
    assert queries.periodic_run_digests(docs(spark, ["a", "b"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(docs(spark, []), min_repeats=3)


def near_by_trial(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(250)} | {"long" * 3000, "long" * 3000 + "s"}
    rows = [(w, rng.choice([2, 3, 30, 31, 400, 5000])) for w in sorted(words)]
    counts = dict(rows)
    expected = {}
    near = {w: [v for v in words if near_by_trial(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    # Repeated words add up, null words do not count.
    table = spark.createDataFrame([*[(w, n - 1) for w, n in rows], *[(w, 1) for w, _ in rows], (None, 9)], "word string, n long")
    for block in (100_000, 40):
        monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
        found = spelling_variants.spelling_variants(table).collect()
        assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected and len(found) == len(words)
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_word_counts_take_whole_letter_runs(spark):
    texts = [None, "", "Éclairs éclairs ÉCLAIRS", "letters-Letters letters2 LETTERS lettersx", "abcdefg", "long" * 20_000 + " " + "long" * 20_000]
    found = {r.word: r.n for r in spelling_variants.word_counts(docs(spark, texts)).collect()}
    assert found == {"letters": 4, "Éclairs": 2, "long" * 20_000: 2}  # only A-Z are lower-cased


def notices_by_trial(words, notices, containment):
    """Labels of templates of which some block holds the stated share, every block compared."""
    found = set()
    for label, notice in notices:
        template = license_scan.text_words(notice)
        for start in range(0, max(len(words), 1), len(template)):
            block = set(words[start : start + 2 * len(template)])
            if len(block & set(template)) >= containment * len(set(template)) - 1e-9:
                found.add(label)
    return found


def test_license_notices_match_brute_force(spark):
    rng = random.Random(5)
    notices = [(str(i), " ".join(rng.choice("abcdefghijkl") + str(i // 2) for _ in range(rng.randint(3, 20)))) for i in range(12)]
    texts = [None, "", "...", "É 1"]
    for _ in range(200):
        _, notice = rng.choice(notices)
        words = notice.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join([*["filler"] * rng.randint(0, 30), *words, *["end"] * rng.randint(0, 9)]))
    rows = license_scan.scan_licenses(docs(spark, texts), keep=("doc_id", "notices"), notices=notices, containment=0.8).collect()
    hits = 0
    for r in rows:
        words = license_scan.text_words(texts[r.doc_id])
        expected = notices_by_trial(words, notices, 0.8)
        labels = {m.label for m in r.notices}
        # Overlapping matches leave the fullest, so some label stands wherever there is any.
        assert labels <= expected and bool(labels) == bool(expected)
        hits += len(labels)
    assert hits > 50


def test_license_query_counts_phrases_and_adds_notices(spark, tmp_path):
    phrases = ["Released under the MIT License.", "under the mit, license; UNDER THE MIT LICENSE", "This work is licensed under the GNU General Public License, version 3."]
    texts = [*phrases, "Licensed under CC BY 4.0", "a license under the moon", None, "word " * 50_000 + "CC BY-NC"]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert [found[i].n_base for i in range(7)] == [1, 2, 0, 0, 0, 0, 1]
    assert [found[i].labels for i in range(7)] == ["mit", "mit", "gpl-3", "cc-by", "", "", "cc-by-nc"]
    assert (found[1].first_word, found[1].last_word, found[6].first_word) == (0, 4, 50_000)
    assert [found[i].score for i in (0, 2, 4, 5)] == [1.0, 1.0, 0.0, 0.0]


def test_repeated_notices_each_count(spark):
    text = " ".join(f"{' '.join(c * 3 for c in pair)} Licensed under CC BY-SA 4.0. " + "w " * 30 for pair in product("ab", repeat=2))
    row = license_scan.scan_licenses(docs(spark, [text, text])).orderBy(F.desc("doc_id")).first()
    assert [m.label for m in row.notices] == ["cc-by-sa"] * 4 and row.phrases == []


def test_line_dedup_spares_other_texts_of_an_id(spark):
    common = [" ".join(f"common{i}{j}" for j in range(12)) for i in range(6)]
    texts = [(1, "\n".join(["first", *common])), (2, "\n".join([*common, "second"])), (2, "\n".join(f"own line {i}" for i in range(8))), (2, None)]
    table = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, removed_lines string")
    found = line_runs.drop_repeated_lines(table)
    assert sorted((r.doc_id, r.text or "", r.removed_lines) for r in found.collect()) == sorted([(1, texts[0][1], 0), (2, "second", 6), (2, texts[2][1], 0), (2, "", 0)])


def test_toxicity_learns_from_long_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(160):
        words = [rng.choice(["river", "stone", "window", "garden", "paper", "quiet"]) for _ in range(900)]
        if i % 4 == 0:
            words[::9] = ["vexgrub"] * 100  # an insult made up for the test
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity(table, table.where("doc_id % 3 > 0"), keep=("doc_id", "toxic")).where("doc_id % 3 = 0").collect()
    assert min(r.score for r in found if r.toxic) > max(r.score for r in found if not r.toxic)
