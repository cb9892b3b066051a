"""Exact, near and partial duplicates against brute force, on small and odd rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from enquete.llm.common import join_groups
from enquete.llm.components import components
from enquete.llm.exact_copies import drop_exact_copies, exact_copies
from enquete.llm.repeated_passages import SuffixAutomaton, remove_repeats
from enquete.llm.simhash import drop_near_copies, near_copies, near_links
from tests.helpers import plan_text

SCHEMA = "doc_id long, text string, kept string, content string, bucket int, component long"
WORDS = ("alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "yew")


def some_texts(n=60, seed=5):
    """Made-up texts: odd ones, copies, near copies and shared passages."""
    draw = random.Random(seed)
    passage = " ".join(draw.choice(WORDS) for _ in range(30))
    texts = [None, "", " \t\n", "a", "a b", "A b", "🙂 " * 40, "oak " * 3000, "oak " * 3000 + " "]
    while len(texts) < n:
        own = [draw.choice(WORDS) + draw.choice(["", ".", ","]) for _ in range(draw.randint(1, 120))]
        texts.append(draw.choice([" ".join(own), " ".join(own) + "  " + passage, draw.choice(texts[3:]) + " yew"]))
    return texts + texts[-6:]


def frame(spark, texts):
    """Rows whose other columns have the names that the operators use."""
    return spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies(spark):
    texts = some_texts()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    docs = frame(spark, texts)
    for hash_all in (False, True):
        got = exact_copies(docs, hash_all=hash_all, buckets=8).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want
    kept = drop_exact_copies(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_a_text_stays_when_its_id_also_stands_for_a_copy(spark):
    rows = [(1, "oak elm fir"), (2, "oak elm fir"), (2, "a text of its own"), (3, "oak  elm fir x"), (None, "yew")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    own = {(2, "a text of its own"), (None, "yew")}
    assert own <= {tuple(r) for r in drop_exact_copies(docs).collect()}
    assert own <= {tuple(r) for r in drop_near_copies(docs).collect()}


def test_repeated_passages(spark):
    texts = some_texts()
    seen, want = {}, {}
    for i, t in enumerate(texts):
        words, gone = re.findall("[^ \t-\r]+", t or ""), set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(frame(spark, texts)).collect()}
    assert got == want


def test_repeated_passages_of_rows_that_share_an_id_or_have_none(spark):
    """Rows of one id are one document; rows without an id are one before all others."""
    draw = random.Random(8)
    passage = lambda: " ".join(draw.choice(WORDS) for _ in range(20))
    a, b, c = passage(), passage(), passage()
    rows = [(None, "no id " + a), (None, a), (3, "x " + b), (3, b + " " + c + " end"), (3, "x " + b), (5, "y " + c), (5, a + " z"),
            (5, "quite another text " + b), (5, None)]
    want = [0, 0, 0, 0, 0, 20, 20, 20, 0]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in got) == sorted(
        (str(i), len((t or "").split()), n) for (i, t), n in zip(rows, want, strict=True))


def test_suffix_automaton_finds_longest_known_runs():
    draw = random.Random(1)
    for _ in range(200):
        known = [[draw.choice("abc") for _ in range(draw.randint(1, 12))] for _ in range(3)]
        text = [draw.choice("abc") for _ in range(20)]
        automaton = SuffixAutomaton()
        for passage in known:
            automaton.add(passage)
        joined = ["".join(p) for p in known]
        want = [max(n for n in range(i + 2) if any("".join(text[i + 1 - n:i + 1]) in p for p in joined)) for i in range(20)]
        assert automaton.match_lengths(text) == want


def fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, bits):
    group = list(range(len(values)))
    for _ in values:
        for i, v in enumerate(values):
            group[i] = min(group[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= bits)
    return group


def test_near_copies(spark):
    texts = some_texts()
    values = [fingerprint(t) for t in texts]
    want = dict(enumerate(zip(values, smallest_reachable(values, 2), strict=True)))
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_copies(docs).collect()}
    assert got == want
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == {g for _, g in want.values()}


@pytest.mark.parametrize("pair_limit", [1, 32])
@pytest.mark.parametrize("bits", [1, 2])
def test_links_join_what_few_bits_tell_apart(spark, bits, pair_limit):
    draw = random.Random(bits)
    values = []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(8):
            values.append(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    values = sorted(set(values))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits, pair_limit)
    found = {r["id"]: r["component"] for r in components(links).collect()}
    want = smallest_reachable(values, bits)
    same = lambda ids: {frozenset(i for i in range(len(ids)) if ids[i] == g) for g in set(ids)}
    assert same([found.get(s, s) for s in signed]) == same(want)


def test_repeated_groups_are_not_sent_to_every_task(spark):
    rows = spark.range(200).selectExpr("id", "id % 3 AS key")
    groups = spark.range(2).selectExpr("id AS key", "id * 10 AS value")
    joined = join_groups(rows, groups, "key", ["id"])
    assert {tuple(r) for r in joined.select("id", "value").collect()} == {
        (i, None if i % 3 == 2 else i % 3 * 10) for i in range(200)}
    assert "Broadcast" not in plan_text(joined)


def test_empty_table(spark):
    docs = frame(spark, ["a"]).where("false")
    assert exact_copies(docs).count() == near_copies(docs).count() == remove_repeats(docs).count() == 0
