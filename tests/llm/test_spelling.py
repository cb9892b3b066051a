"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from enquete.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def slips(draw, word, signs="abé"):
    at = draw.randrange(len(word) + 1)
    return draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(signs) + word[at + draw.randint(0, 1):]])


@pytest.mark.parametrize("crowd", [0, 3, 100])
def test_pairs_equal_brute_force(spark, crowd):
    draw = random.Random(crowd)
    words = {"aaaaaa", "aaaaaaa", "ab", "abc", "éa"}
    while len(words) < 400:
        word = "".join(draw.choices("abé", k=draw.randint(2, 9)))
        words |= {w for w in (word, slips(draw, word), slips(draw, word)) if len(w) > 1}
    words = sorted(words)
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"), crowd).collect()
    want = {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}
    assert len(found) == len(want) and {frozenset((r["a"], r["b"])) for r in found} == want
    assert all(words[r["n_a"]] == r["a"] and words[r["n_b"]] == r["b"] for r in found)


def test_forms_and_roots(spark):
    draw = random.Random(9)
    counts = Counter({"letters": 625, "lettera": 125, "letteras": 25, "letterass": 5, "xletters": 125, "short": 900, "shorts": 3,
                      "neither": 7, "neithet": 34})
    for _ in range(60):
        counts[slips(draw, draw.choice(["letters", "lettera", "letteras"]))] += draw.choice([1, 5, 6, 30])
    rows = [(w, None, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, None, "x", 1), ("", None, "x", 1)]
    docs = spark.createDataFrame(rows, "word string, n long, near string, best int")
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {w: (n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(docs).collect()}
    assert got == want and want["letterass"][4] == "letters" and want["neither"][2] is None
    assert spelling_variants(docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants(docs, ratio=1)


def test_words_of_texts(spark):
    texts = [None, "", "12 -", "Don't STOP naïve Éa1b", "ÀÉ " * 5000, "a" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = Counter((i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(map(tuple, words_of(docs).collect())) == want
