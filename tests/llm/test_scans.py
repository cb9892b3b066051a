"""Leaks, credentials, licences and URL lists on rows made up for the tests."""

import datetime
import re

from enquete.llm.credentials import PARTS, find_credentials
from enquete.llm.leaks import _windows, drop_leaked, find_leaks
from enquete.llm.licences import NOTICES, find_licences
from enquete.llm.url_lists import judge_captures

ITEM = "If Alice has 12 apples and walks 5 km to the old market with Alice and 12 friends, how many apples are left?"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "doc_id long, text string, at int, window string")


def test_leaks_with_changed_values(spark):
    changed = ITEM.replace("Alice", "Bob").replace("12", "7").replace("km", "miles")
    texts = ["Before. " + ITEM + " After.", "so " + changed, changed.replace("with Bob", "with Carl"), "other words " * 50, None, ""]
    docs = docs_of(spark, texts)
    items = spark.createDataFrame([(9, ITEM), (8, None), (7, "too short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["share"], r["changed_slots"]) for r in find_leaks(docs, items).collect()}
    assert found == {0: (9, 1.0, 0), 1: (9, 1.0, 3)}
    assert {r["doc_id"] for r in drop_leaked(docs, items).collect()} == {2, 3, 4, 5}
    assert find_leaks(docs.where("false"), items).count() == find_leaks(docs, items.where("false")).count() == 0


def leaked(spark, item, texts):
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    return {r["doc_id"]: (r["n_words"], r["changed_slots"]) for r in find_leaks(docs_of(spark, texts), items).collect()}


def test_short_items_are_found_whole(spark):
    item = "which river flows through the capital of france"
    texts = ["word " * before + item + " then more" for before in range(6)] + [item.replace("river", "road"), item]
    assert leaked(spark, item, texts) == {i: (8, 0) for i in (0, 1, 2, 3, 4, 5, 7)}


def test_a_number_with_points_or_commas_is_one_value(spark):
    item = "the farmer sells about 900 boxes of fresh fruit and then buys 3 more old carts"
    texts = [item.replace("900", n) for n in ("1,200", "3.5", "1,250,000.75", "17")]
    assert leaked(spark, item, texts) == {i: (len(item.split()), 1) for i in range(4)}


def test_a_literal_run_counts_beside_inconsistent_values(spark):
    item = ("there are 3 boats near the long wooden pier and every one of them carries fresh fish to the town "
            "where 3 cooks wait")
    assert leaked(spark, item, [item.replace("3 cooks", "4 cooks")]) == {0: (len(item.split()), 1)}


def test_copies_in_other_case_and_with_other_line_breaks_are_found(spark):
    item = "when Ana met Boris and Clara near Delft they gave Emil and Frida some bread"
    texts = ["x " * before + copy for before in range(5) for copy in (item.lower(), item.upper(), item.title())]
    texts += ["x " * before + item.replace(" ", "\n  ").replace("Ana", "Olga").replace("Emil", "Hugo") for before in range(5)]
    found = leaked(spark, item, texts)
    assert [found.get(i, (0, 0))[1] for i in range(20)] == [0] * 15 + [2] * 5 and len(found) == 20


def spans(spark, texts):
    kinds = [p.kind for p in PARTS]
    return {r["doc_id"]: [(kinds[s["rank"]], s["start"], s["end"]) for s in r["spans"]]
            for r in find_credentials(docs_of(spark, texts)).collect()}


def test_credentials_of_rows_without_id_and_of_repeated_rows(spark):
    """All keys are made up."""
    text = "user: maria secret: abc123"
    rows = spark.createDataFrame([(None, text), (None, None), (7, text), (7, text), (8, "x" * 100_000 + " " + text)], "doc_id long, text string")
    found = {r["doc_id"]: [(PARTS[s["rank"]].kind, s["start"]) for s in r["spans"]] for r in find_credentials(rows).collect()}
    assert found == {None: [("user", 0), ("assign", 12)], 7: [("user", 0), ("assign", 12)], 8: [("user", 100_001), ("assign", 100_013)]}
    assert find_credentials(rows.limit(0)).count() == 0


def test_sure_credentials_stand_alone_and_weak_ones_need_company(spark):
    """All keys are made up."""
    access, key = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    texts = [f"🙂 password = 'hunter22' {access}", f"{key} alone", f"{access} then {key}", f"{access} {'.' * 900} {key}",
             "user: maria https://db.example.org/x", "user: maria secret: abc123 https://db.example.org/x",
             "secret: token : abcdefgh", "token=abcdef token=ghijkl " * 3, "d" * 30, None, ""]
    found = spans(spark, texts)
    assert found[0] == [("assign", 2, 22), ("access", 24, 44)]
    assert [[k for k, *_ in found[i]] for i in range(1, 7)] == [
        [], ["access", "key"], ["access"], [], ["user", "assign", "endpoint"], []]
    assert [s[1:] for s in found[7]] == [m.span() for m in re.finditer(r"token=\w+", texts[7])]
    assert (found[8], found[9], found[10]) == ([("hex", 0, 30)], [], [])


def test_company_is_measured_from_the_ends_of_long_parts(spark):
    """All keys are made up."""
    endpoint, secret, user = "https://" + "h" * 52, "secret: abc123", "user: maria"
    signed = "https://db.example.org/" + "s" * 1500
    texts = [" " * before + f"{endpoint} {user} {'.' * 346} {secret}" for before in (10, 390)]
    texts += [f"{user} {signed} {secret}", f"{'d' * 1300} {user}", f"{user} {'d' * 1300}", f"{'d' * 1300} {'.' * 400} {user}"]
    found = {i: [k for k, *_ in parts] for i, parts in spans(spark, texts).items()}
    assert found[0] == found[1] == ["endpoint", "user", "assign"]
    assert found[2] == ["endpoint", "assign"]
    assert (found[3], found[4], found[5]) == (["hex", "user"], ["user", "hex"], ["hex"])


def test_licence_phrases_and_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "license. apache", "GENERAL public-license; cc-by and CC BY",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "rights reserved",
             None, "", "é ü"]
    found = {r["doc_id"]: r for r in find_licences(docs_of(spark, texts)).collect()}
    assert found[0]["notices"] == ["apache-2.0"] and found[3]["notices"] == ["mit"]
    assert [(p["label"], p["start"]) for p in found[2]["places"]] == [("gpl", 0), ("cc-by", 3), ("cc-by", 6)]
    assert [found[i]["n_words"] for i in (2, 5, 6, 7)] == [8, 0, 0, 2]
    assert all(not found[i]["places"] and not found[i]["notices"] for i in (1, 4, 5, 6, 7))


def test_a_mere_mention_is_no_notice(spark):
    texts = ["This project is not under the Apache License.", "see the GNU General Public License for details", "an MIT license",
             "This work is licensed under the GNU General Public License."]
    for alone in (texts, texts[:1], texts[1:2]):
        found = {r["doc_id"]: r for r in find_licences(docs_of(spark, alone)).collect()}
        assert [found[i]["notices"] for i in range(len(alone))] == [["gpl-notice"] if t == texts[3] else [] for t in alone]
    assert [p["label"] for p in find_licences(docs_of(spark, texts[1:2])).first()["places"]] == ["gpl"]


def test_a_phrase_of_common_words_is_found(spark):
    found = find_licences(docs_of(spark, ["Use for any work.", "any"]), phrases=(("free", "for any work"),)).orderBy("doc_id").collect()
    assert [[p["start"] for p in r["places"]] for r in found] == [[1], []]


def test_all_documents_say_which_words_are_rare(spark):
    notices = (("zeta", "zeta license", "zeta license person work"),)
    texts = ["zeta license other work"] + ["any person"] * 3
    found = find_licences(docs_of(spark, texts), notices=notices, rare_words=1).orderBy("doc_id").collect()
    assert [r["notices"] for r in found] == [["zeta"], [], [], []]


def test_licences_of_repeated_rows_long_texts_and_no_rows(spark):
    long = "filler words " * 100_000 + NOTICES[0][2]
    docs = docs_of(spark, [long, "x"]).union(docs_of(spark, [long]))
    assert sorted((r["doc_id"], r["n_words"], r["notices"]) for r in find_licences(docs).collect()) == [
        (0, 200_008, ["apache-2.0"]), (0, 200_008, ["apache-2.0"]), (1, 1, [])]
    assert find_licences(docs.where("false")).count() == 0


def test_every_notice_of_a_text_with_many_is_found(spark):
    wording = {label: text for label, _, text in NOTICES}
    several = ["mit", "bsd", "mpl-2.0", "apache-2.0"]
    texts = ["\n\n".join(wording[label] for label in several)] + [wording["mit"]] * 5
    found = {r["doc_id"]: r["notices"] for r in find_licences(docs_of(spark, texts)).collect()}
    assert found[0] == sorted(several) and found[5] == ["mit"]


def test_the_entry_of_the_fetch_time_decides(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("spam.org", "block", day(5)), ("spam.org", "remove", day(10)), ("ok.spam.org", "allow", day(6)),
        ("both.org", "allow", day(5)), ("both.org", "block", day(5)), (None, "block", day(1)), ("x.org", None, day(1))],
        "domain string, action string, listed_at timestamp")
    urls = [("http://a.spam.org/x", 4), ("http://a.spam.org/x", 5), ("//SPAM.org.:80", 9), ("https://u@spam.org", 10),
            ("http://ok.spam.org", 7), ("http://ok.spam.org", 5), ("http://both.org", 6), ("nohost", 6), (None, 6)]
    pages = spark.createDataFrame([(i, u, day(d), "z") for i, (u, d) in enumerate(urls)],
                                  "page_id long, url string, fetched_at timestamp, domain string")
    found = {r["page_id"]: r["blocked"] for r in judge_captures(pages, entries).collect()}
    assert [found[i] for i in range(len(urls))] == [False, True, True, False, False, True, True, False, False]
    assert judge_captures(pages, entries.where("false")).where("blocked").count() == 0


def test_words_are_lower_cased_once_for_all_windows(spark):
    texts = spark.createDataFrame([(1, ["a", "b"])], "doc_id long, words array<string>")
    plan = _windows(texts.repartition(2), "doc_id", 8, 5, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1
