"""Licence notices in texts, found by a positional index of their rarest words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enquete.llm.common import settled, whole

# Everything in ASCII but letters (after lower-casing) and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words stand together: label, words.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Notices: label, key phrase that must be there, wording.
NOTICES = (
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met"),
    ("gpl-notice", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation"),
    ("gpl-notice", "gnu general public license", "this work is licensed under the gnu general public license"),
    ("mpl-2.0", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("unlicense", "unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
)

# Licence words that any text may have. A text with no other licence word has no notice.
COMMON_WORDS = frozenset(
    "0 2 4 a all and any are as by can conditions following for form forms free in into is it of or "
    "person program public published source terms that the this to under use version with work you".split())


def _constants(spark, rows, columns: str) -> DataFrame:
    """A few rows of whole numbers and plain words as a table to broadcast."""
    values = ", ".join("(" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in row) + ")" for row in rows)
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})"))


def _postings(spark, texts) -> DataFrame:
    """Word positions of a few texts: text_no, word, at, n_words."""
    rows = [(no, word, at, len(words)) for no, text in enumerate(texts)
            for words in [text.split()] for at, word in enumerate(words)]
    return _constants(spark, rows, "text_no, word, at, n_words")


def _without(text: str, key: str) -> list[str]:
    """The words of a notice, empty ones in place of its key phrase."""
    before, after = text.split(key, 1)
    return before.split() + [""] * len(key.split()) + after.split()


def _places(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Starts of whole phrases: every word of the phrase at its own distance from the start."""
    return (words.join(phrases, "word")
            .groupBy("row_no", "doc_id", "text_no", "n_words", (F.col("pos") - F.col("at")).alias("start"))
            .count().where("count = n_words").select("row_no", "doc_id", "text_no", "start"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases=PHRASES, notices=NOTICES, rare_words: int = 8,
                  min_share: float = 0.5) -> DataFrame:
    """One row per document with its licence phrases and notices.

    Texts are cut into words once and only licence words keep their positions, in texts that may have a notice.
    Document frequencies of these words over all documents say which are rare. The
    ``rare_words`` rarest words of each notice, its key phrase aside, are looked up by their
    positions; those that agree on where the notice would start count for it. A notice is
    found when at least ``min_share`` of them agree and its key phrase stands at the place
    the notice gives it. So a text that only mentions a licence has no notice.

    Null and empty texts have no words and no licence. Rows that repeat an id give
    one row each.

    Returns doc_id, n_words, places (phrase label and start, in text order), notices
    (labels) and score: the best agreement, 1 for a phrase, 0 for neither.
    """
    spark = docs.sparkSession
    keys = sorted({key for _, key, _ in notices})
    vocabulary = sorted({w for text in [p for _, p in phrases] + keys + [n for *_, n in notices]
                         for w in text.split()})
    known = F.array(*[F.lit(w) for w in vocabulary])
    # A phrase of common words only can't do without them.
    common = {w for text in [p for _, p in phrases] + keys if COMMON_WORDS.issuperset(text.split()) for w in text.split()}
    telling = F.array(*[F.lit(w) for w in vocabulary if w not in COMMON_WORDS or w in common])

    folded = F.translate(whole(text_col), ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(folded, SEPARATORS), "")
    cut = docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("pos"))),
                      lambda p: F.array_contains(known, p["word"]))
    files = settled(cut.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", F.size("words").cast("long").alias("n_words"),
        F.array_intersect(known, "words").alias("seen"), F.when(F.arrays_overlap("words", telling), placed).alias("found")))

    words = files.select("row_no", "doc_id", F.explode("found").alias("f")).select("row_no", "doc_id", "f.*")
    starts = _places(words, _postings(spark, [text for _, text in phrases]))
    label = F.element_at(F.array(*[F.lit(name) for name, _ in phrases]), F.col("text_no") + 1)
    places = starts.groupBy("row_no").agg(
        F.sort_array(F.collect_list(F.struct("start", label.alias("label")))).alias("places"))

    # Words outside the key phrase, which is checked by itself. A notice's rarest ones stand for it.
    notice_words = _constants(spark, [(no, word, at) for no, (_, key, text) in enumerate(notices)
                                      for at, word in enumerate(_without(text, key)) if word], "text_no, word, at")
    # Texts without a telling word have no positions but count here.
    frequency = files.select(F.explode("seen").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("in_docs"))
    rarest = Window.partitionBy("text_no").orderBy(F.coalesce("in_docs", F.lit(0)), "word", "at")
    looked_up = settled(notice_words.join(frequency, "word", "left").withColumn("rank", F.row_number().over(rarest))
                        .where(F.col("rank") <= rare_words)
                        .withColumn("n_wanted", F.count(F.lit(1)).over(Window.partitionBy("text_no")))
                        .select("text_no", "word", "at", "n_wanted"))
    agreeing = (words.join(F.broadcast(looked_up), "word")
                .groupBy("row_no", "text_no", "n_wanted", (F.col("pos") - F.col("at")).alias("start"))
                .agg(F.count(F.lit(1)).alias("n_agreeing")))
    key_at = _constants(spark, [(no, keys.index(key), len(text[:text.index(key)].split()))
                                for no, (_, key, text) in enumerate(notices)], "text_no, key_no, key_at")
    key_starts = _places(words, _postings(spark, keys)).select(
        "row_no", F.col("text_no").alias("key_no"), F.col("start").alias("key_start"))
    name = F.element_at(F.array(*[F.lit(n) for n, *_ in notices]), F.col("text_no") + 1)
    share = F.col("n_agreeing") / F.col("n_wanted")
    matched = (agreeing.where(share >= min_share)
               .join(key_at, "text_no")
               .withColumn("key_start", F.col("start") + F.col("key_at"))
               .join(key_starts, ["row_no", "key_no", "key_start"], "left_semi")
               .groupBy("row_no").agg(F.sort_array(F.collect_set(name)).alias("notices"),
                                      F.max(share).alias("share")))
    no_places = F.array().cast("array<struct<start:int,label:string>>")
    return (files.select("row_no", "doc_id", "n_words").join(places, "row_no", "left")
            .join(matched, "row_no", "left")
            .select("doc_id", "n_words", F.coalesce("places", no_places).alias("places"),
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.when(F.col("places").isNotNull(), 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
