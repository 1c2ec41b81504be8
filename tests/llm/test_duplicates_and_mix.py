"""Fingerprints, duplicates, languages and the mix against plain readings of small tables."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import (exact_duplicates, fingerprints, language, mixing, near_duplicates,
                           storage)
from courtside.llm.shingles import text_shingles

SCHEMA = "doc_id long, text string, lang string, source string, kept int"


def words(seed, n, letters="abcdefgh"):
    """Made-up text of n random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def shingle_set(text, width=5):
    found = (text or "").split()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found \
        else set()


def jaccard(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_shingles_equal_exactly_where_words_do():
    texts = ["a b c d e f", "a b c d e", "b c d e f g", "a\nb\tc d  e f ", "a b", "", None, "  ",
             "b a", "ab", "x" * 3000]
    found = text_shingles(pa.array(texts, pa.string()))
    assert [len(set(x.tolist())) for x in found] == [len(shingle_set(t)) for t in texts]
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert len(set(found[i].tolist()) & set(found[j].tolist())) == \
                len(shingle_set(a) & shingle_set(b)), (i, j)
    assert text_shingles(pa.array(texts, pa.string()).slice(1, 2))[0].tolist() == found[1].tolist()


def test_sketches_estimate_and_merge(spark):
    base = words(1, 900).split()
    rows = [(0, " ".join(base), " ".join(base[:600] + words(2, 300).split())),
            (1, " ".join(base[:40]), " ".join(base[:30])), (2, None, ""), (3, "a b", None),
            (4, " ".join(base), " ".join(base[:300]))]
    df = fingerprints.with_sketches(
        spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "x", "b": "y"})
    x, y = F.col("x"), F.col("y")
    got = {r.doc_id: r for r in df.select(
        "doc_id", fingerprints.resemblance(x, y).alias("near"),
        fingerprints.containment(y, x).alias("inside"),
        fingerprints.distinct_shingles(x).alias("n"), fingerprints.as_text(x).alias("s")).collect()}
    for i, a, b in rows:
        exact = len(shingle_set(a)) < fingerprints.SIZE and len(shingle_set(b)) < fingerprints.SIZE
        assert got[i].near == pytest.approx(jaccard(a, b), abs=1e-9 if exact else 0.13)
        assert got[i].n == pytest.approx(len(shingle_set(a)), rel=0.25)
    assert got[4].inside > 0.75 and got[2].inside == 1
    assert got[0].s == got[4].s and len(got[0].s) == fingerprints.SIZE * 12
    halves = fingerprints.with_sketches(
        spark.createDataFrame([(" ".join(base[:502]),), (" ".join(base[498:]),)], "a string"),
        {"a": "x"}).agg(fingerprints.as_text(fingerprints.merged(F.col("x"))).alias("s")).first()
    assert halves.s == got[0].s


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["Same", "same", "SAME", "ÄB", "äb", "Äb", None, "", "long " * 4000, "LONG " * 4000,
             "long " * 3999 + "lonG!"]
    rows = [(i, t, None, "s", 1) for i, t in enumerate(texts)]
    rows += [(100 + i, "hot copy", None, None, 1) for i in range(300)]
    rows += [(7, "", None, None, 1), (None, "same", None, None, 1), (None, "alone", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = exact_duplicates.exact_duplicates(docs).collect()
    lower = lambda t: (t or "").encode().lower()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(hashlib.sha256(lower(t)).hexdigest(), []).append(i)
    assert len(got) == len(rows)
    for digest, ids in groups.items():
        own = [r for r in got if r.text_sha256 == digest]
        top = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in own)
        assert {(r.keep_id, r.group_size) for r in own} == {(top, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [top]
    stay = storage.rows_that_stay(docs, exact_duplicates.exact_duplicates(docs), "doc_id", "text")
    assert stay.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in stay.collect()))) == sorted(
        str(i) for i in [2, 4, 5, 7, 9, 10, 399, None, None])
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def brute_classes(rows, least=0.8):
    """Single-linkage classes by comparing every pair of texts."""
    label = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j and label[i] != label[j] and jaccard(a, b) >= least:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_near_duplicates_find_the_classes_of_a_full_comparison(spark):
    rows, draw = [], random.Random(5)
    for family in range(12):
        base = words(family, 260).split()
        for member in range(1 if family < 4 else family * 2):
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 3])):
                text[draw.randrange(len(text))] = "changed" + str(draw.random())
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows), t) for t in (None, "", "two words", "two words", "a b c d e f g h i j")]
    passage = words(99, 60)
    rows += [(len(rows) + i, f"{words(200 + i, 150)} {passage} {words(300 + i, 150)}")
             for i in range(30)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute_classes(rows)


def test_texts_with_swapped_halves_are_not_near_duplicates(spark):
    a, b = words(1, 300), words(2, 300)
    docs = spark.createDataFrame([(1, f"{a} {b}"), (2, f"{b} {a}"), (3, f"{a} {b} end")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_pairs_are_found_among_thousands_of_texts_with_one_common_passage(spark):
    draw = random.Random(4)
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = []
    for pair in range(6000):
        own = [f"w{draw.randrange(10**9)}" for _ in range(40)]
        rows.append((2 * pair, " ".join([passage, *own])))
        rows.append((2 * pair + 1, " ".join([passage, *own[:-1], "changed"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def edited(text, changes, draw):
    """The words of ``text`` with so many of them replaced."""
    out = list(text)
    for at in draw.sample(range(len(out)), changes):
        out[at] = f"changed{draw.randrange(10**9)}"
    return " ".join(out)


def test_thousands_of_copies_that_only_resemble_their_original_are_one_class(spark):
    draw, base = random.Random(8), [f"w{i}" for i in range(200)]
    rows = [(i, edited(base, 4, draw)) for i in range(5000)]
    rows[3000] = (3000, " ".join(base))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).where("class_id != 0").count() == 0


def test_links_that_fail_do_not_hide_those_that_hold(spark):
    rows = []
    for family in range(2):
        draw, base = random.Random(family), words(family, 1000).split()
        rows += [(len(rows) + i, edited(base, 12, draw)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute_classes(rows)


def test_blocks_of_a_bucket_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "WIDE_BLOCK", 20)
    draw, passage = random.Random(6), " ".join(f"shared{i}" for i in range(60))
    rows = []
    for pair in range(100):
        own = [f"w{draw.randrange(10**9)}" for _ in range(40)]
        rows.append((2 * pair, " ".join([passage, *own])))
        rows.append((2 * pair + 1, " ".join([passage, *own[:-1], "changed"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_take_odd_rows(spark):
    docs = spark.createDataFrame([(None, "p q r"), (4, "p q r"), (4, "p q r"), (None, "alone")],
                                 "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.class_id, r.copies) for r in got if r.class_id) == [
        ("4", 4, 3), ("4", 4, 3), ("None", 4, 3)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "ghijk", "dd": "jklma"}
    rows = [(i, words(i, 4 + i % 60, letters), name, "s", i % 2)
            for i, (name, letters) in enumerate(list(kinds.items()) * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where("kept = 0"))
    assert model.languages == ["aa", "cc"]
    model = language.fit(docs.where("doc_id % 3 > 0"))
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "", None, None, 0),
                                 (-3, "12 ++", None, None, 0)], SCHEMA)
    got = {r.doc_id: r for r in language.with_language(docs.unionByName(odd), model).collect()}
    assert {got[i].lang_pred for i in (-1, -2, -3)} == {"und"}
    right = sum(got[i].lang_pred == name for i, _, name, *_ in rows if i % 3 == 0)
    assert right >= 0.97 * len(rows) / 3
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 3, 4, 7, 8, 30])
def test_codewords_of_languages_are_far_apart(n):
    code = language.codewords(n).astype(int)
    gap = min(((code[i] != code[j]).sum() for i in range(n) for j in range(i)))
    assert gap >= code.shape[1] / (2 if n <= 7 else 4)


def fill(budget, children):
    """Plain water filling: (most, weight) per child; what a child can't take goes to the rest."""
    given, open_ones = [0.0] * len(children), set(range(len(children)))
    while budget > 1e-9 and open_ones:
        total = sum(children[i][1] for i in open_ones)
        rate = min([budget / total, *((children[i][0] - given[i]) / children[i][1]
                                      for i in open_ones)])
        for i in open_ones:
            given[i] += rate * children[i][1]
        budget -= rate * total
        open_ones = {i for i in open_ones if children[i][0] - given[i] > 1e-6}
    return given


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (0.9, 1), (1.0, 3), (1.7, 2), (5.0, 2)])
def test_budgets_go_to_siblings_before_other_branches(spark, share, epochs):
    supply = {("x", "a"): 1000, ("x", "b"): 50, ("y", "a"): 300, ("y", "c"): 10, ("z", ""): 0}
    weights = {("x",): 1.0, ("y",): 4.0, ("x", "b"): 9.0}
    df = spark.createDataFrame([(*k, v) for k, v in supply.items()], "d string, l string, tokens long")
    got = {(r.d, r.l): r.budget for r in
           mixing.leaf_budgets(df, ["d", "l"], weights, share, epochs).collect()}
    tops = sorted({k[0] for k in supply})
    most = [sum(v * epochs for k, v in supply.items() if k[0] == d) for d in tops]
    by_top = fill(sum(supply.values()) * min(share, epochs),
                  list(zip(most, [weights.get((d,), 1.0) for d in tops])))
    for top, budget in zip(tops, by_top):
        leaves = [k for k in supply if k[0] == top]
        expected = fill(budget, [(supply[k] * epochs, weights.get(k, 1.0)) for k in leaves])
        for leaf, value in zip(leaves, expected):
            assert got[leaf] == pytest.approx(value, abs=1e-3)


def test_the_mix_meets_its_budgets(spark):
    rows = [(i, words(i, 1 + i % 40), "en" if i % 5 else None, "hot" if i % 3 else f"s{i % 4}", 1)
            for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {("en",): 1.0, ("",): 1.0, ("en", "s1"): 3.0}
    got = mixing.mixed(docs, levels, weights, share=0.8, epochs=2).collect()
    size = {i: len(t.split()) for i, t, *_ in rows}
    supply, used, uses = {}, {}, {}
    for i, t, lang, source, _ in rows:
        supply[lang or "", source] = supply.get((lang or "", source), 0) + size[i]
    for r in got:
        assert r.tokens == size[r.doc_id]
        used[r.lang, r.source] = used.get((r.lang, r.source), 0) + r.tokens
        uses.setdefault(r.doc_id, []).append(r.epoch)
    assert all(sorted(x) == list(range(len(x))) and len(x) <= 2 for x in uses.values())
    frame = spark.createDataFrame([(*k, v) for k, v in supply.items()],
                                  "lang string, source string, tokens long")
    for r in mixing.leaf_budgets(frame, ["lang", "source"], weights, 0.8, 2).collect():
        assert r.budget - 40 <= used.get((r.lang, r.source), 0) <= r.budget + 1e-6
    assert mixing.mixed(docs.limit(0), levels, weights, 0.8).count() == 0
