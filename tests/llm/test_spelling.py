"""Near words and their forms equal those found by comparing all words. The words are made up."""

import random
from collections import Counter

from courtside.llm import spelling


def all_near(words):
    return {w: [v for v in words if v != w and spelling.one_edit_apart(w, v)] for w in words}


def test_one_edit():
    assert spelling.one_edit_apart("house", "mouse") and spelling.one_edit_apart("house", "houses")
    assert spelling.one_edit_apart("ouse", "house") and spelling.one_edit_apart("hoouse", "house")
    assert not spelling.one_edit_apart("house", "house")
    assert not spelling.one_edit_apart("house", "huose")
    assert not spelling.one_edit_apart("house", "housing")


def test_near_words_meet_whatever_the_dictionary():
    draw = random.Random(5)
    words = {"".join(draw.choices("ab", k=draw.randint(5, 8))) for _ in range(300)}
    grams = Counter(g for w in words for g in {
        f"^{w}$"[i:i + k] for k in range(2, 13) for i in range(len(w) + 3 - k)})
    for few in (0, 5, 50, 10 ** 6):
        frequent = frozenset(g for g, n in grams.items() if n > few)
        lists = {w: spelling.meeting_lists(w, frequent) for w in words}
        for word, near in all_near(sorted(words)).items():
            assert all(lists[word] & lists[other] for other in near)


def test_forms_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FEW_WORDS", 3)
    draw = random.Random(6)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 7))) for _ in range(400)] + ["k" * 5000]
    uses = [word for word in words for _ in range(draw.choice([1, 2, 3, 4, 9, 30]))]
    draw.shuffle(uses)
    texts = [" ".join(uses[i::50]).replace("a", "A") for i in range(50)] + [None, "", "12 !"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = {w: n for w, n in Counter(uses).items() if len(w) >= 5 and n >= 3}
    near, forms = all_near(sorted(counts)), {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    got = {tuple(r) for r in spelling.spelling_forms(docs).collect()}
    assert got == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w)))
                   for w, n in counts.items()}


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_forms(docs).collect() == []
