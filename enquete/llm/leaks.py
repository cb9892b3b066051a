"""Benchmark questions in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import whole
from enquete.sources.star import bounded_broadcast

UNITS = ("km", "kilometer", "kilometers", "kilometre", "kilometres", "m", "meter", "meters", "metre", "metres", "cm",
         "mm", "mile", "miles", "foot", "feet", "inch", "inches", "yard", "yards", "g", "gram", "grams", "kg",
         "kilogram", "kilograms", "pound", "pounds", "lb", "lbs", "ounce", "ounces", "liter", "liters", "litre",
         "litres", "ml", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day",
         "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros",
         "cent", "cents", "percent")
# Numbers and names (capitalised words inside a sentence) get a mark in front. So do the
# later parts of numbers with points or commas, which then don't separate words.
MARK = "\u0001"
NUMBER_OR_NAME = (r"[\p{Lu}0-9.,](?:(?<=[\p{Ll},;] \p{Lu})\p{Ll}+|(?<=\d)(?<![\p{L}\d]\d)\d*"
                  r"|(?<=\d[.,])(?<!\p{L}\d{1,30}[.,])\d+)")
# Control characters, ASCII and Latin-1 punctuation, and general punctuation separate words.
BETWEEN_WORDS = r"(?<!\x01)[\x02-\x2F\x3A-\x40\x5B-\x60\x7B-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F]+"


# White space other than one blank, as in texts with other line breaks.
_SPACE = r"\s\x85\xA0\u2000-\u200B\u2028\u2029\u202F\u205F"
WIDE_SPACE = rf"(?:[{_SPACE}&&[^\x20]]|\x20(?=[{_SPACE}]))[{_SPACE}]*"


def template_words(text: Column) -> Column:
    """Words of a text; numbers and names carry a mark."""
    return F.split(F.regexp_replace(F.regexp_replace(text, WIDE_SPACE, " "), NUMBER_OR_NAME, f"{MARK}$0"), BETWEEN_WORDS)


def _bare(word: Column) -> Column:
    """The word in lower case, without marks."""
    return F.lower(F.when(word.contains(MARK), F.translate(word, MARK, "")).otherwise(word))


def _caseless_form(word: Column, bare: Column | None = None) -> Column:
    """The word in lower case, or the type of the slot it fills if that shows without capitals."""
    folded = _bare(word) if bare is None else bare
    return (F.when(word.startswith(MARK) & F.substring(word, 2, 1).between("0", "9"), "<number>")
            .when(folded.isin(*UNITS), "<unit>").otherwise(folded))


def _form(word: Column, caseless: Column | None = None) -> Column:
    """The word in lower case, or the type of the slot it fills."""
    name = word.startswith(MARK) & ~F.substring(word, 2, 1).between("0", "9")
    return F.when(name, "<name>").otherwise(_caseless_form(word) if caseless is None else caseless)


def _windows(texts: DataFrame, id_col: str, n: int, step: int, around: int) -> DataFrame:
    """Every ``step``-th run of ``n`` template words: its hash, its place, and its words
    with ``around`` more on either side. Runs with names have a second row, with the hash
    that they have when names are read as plain words."""
    # Lower-casing every word takes most of the time, so it is done once.
    caseless = F.zip_with("words", F.transform("words", _bare), _caseless_form)
    forms = (texts.select(id_col, "words", caseless.alias("caseless"))
             .select("*", F.zip_with("words", "caseless", _form).alias("forms")))
    starts = F.when(F.size("forms") >= n, F.sequence(F.lit(1), F.size("forms") - n + 1, F.lit(step)))
    first = lambda i: F.greatest(i - around, F.lit(1))
    part = lambda c, i: F.slice(c, first(i), i + n + around - first(i))
    return forms.select(id_col, F.explode(F.transform(starts, lambda i: F.struct(
        F.array_distinct(F.array(F.xxhash64(F.slice("forms", i, n)), F.xxhash64(F.slice("caseless", i, n)))).alias("hashes"),
        i.alias("at"), part("words", i).alias("words")
    ))).alias("w")).select(id_col, F.explode("w.hashes").alias("window"), "w.at", "w.words")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 8,
               min_words: int = 13) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it.

    Texts become templates. Windows of ``window`` template words are looked up by hash
    among those of the items. Documents look up every (``min_words`` - ``window``)-th
    window and items hold all of theirs, both with names as slots and with names as plain
    words. So every run of ``min_words`` words is met that is shared in one of these
    readings, and with it every literal copy, whatever its case and line breaks. The
    words around a hit are then compared with the item's. A pair is reported
    when ``min_words`` words in a row agree and either are the same but for case, or its
    slots are consistent: each value of the item stands for one value in the document
    throughout.

    Items of ``window`` to ``min_words`` - 1 words are reported when all their words
    agree. They may share a single window with a document, so if there are any, documents
    look all their windows up. Shorter items are never reported, as they may stand in any
    text by chance. Null texts hold nothing. Repeated rows give one pair.

    Returns doc_id, item_id, n_words of the item found, their share of the item and
    changed_slots, the number of values that differ.
    """
    step = min_words - window
    items = benchmark.select(F.col(item_col).alias("item_id"),
                             F.array_remove(template_words(whole(item_text_col)), "").alias("words"))
    item_windows = (_windows(items, "item_id", window, 1, 0)
                    .select("item_id", "window", F.col("at").alias("item_at"))
                    .join(items.withColumnRenamed("words", "item_words"), "item_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), template_words(whole(text_col)).alias("words"))
    some_short = not items.where(F.size("words").between(window, min_words - 1)).isEmpty()
    hits = (_windows(texts, "doc_id", window, 1 if some_short else step, step)
            .join(bounded_broadcast(item_windows, 1_000_000), "window")
            .where((F.size("item_words") < min_words) | ((F.col("at") - 1) % step == 0)))

    # Each word of the document beside the item's word at the same place.
    first = F.col("item_at") - F.least(F.col("at") - 1, F.lit(step))
    sides = F.transform("words", lambda w, k: F.struct(
        w.alias("doc"), F.get("item_words", first + k - 1).alias("item"), (first + k).alias("place")))
    same = lambda s: F.coalesce(_bare(s["doc"]) == _bare(s["item"]), F.lit(False))
    agree = lambda s: same(s) | F.coalesce(_form(s["doc"]) == _form(s["item"]), F.lit(False))
    longest = lambda test: F.aggregate(
        "sides", F.struct(F.lit(0).alias("run"), F.lit(0).alias("best")), lambda a, s: F.struct(
            F.when(test(s), a["run"] + 1).otherwise(0).alias("run"),
            F.greatest(a["best"], F.when(test(s), a["run"] + 1).otherwise(0)).alias("best")))["best"]
    enough = F.least(F.lit(min_words), "size")
    offset = (F.col("at") - F.col("item_at")).alias("offset")
    placed = (hits.select("doc_id", "item_id", offset, F.size("item_words").alias("size"), sides.alias("sides"))
              .where(longest(agree) >= enough)
              .select("doc_id", "item_id", "offset", "size", (longest(same) >= enough).alias("literal"),
                      F.explode(F.filter("sides", agree)).alias("s"))
              .select("doc_id", "item_id", "offset", "size", "literal", "s.*"))
    is_slot = _form(F.col("item")).startswith("<")
    values = F.collect_set(F.when(is_slot, F.struct(_bare(F.col("item")).alias("item"), _bare(F.col("doc")).alias("doc"))))
    found = placed.groupBy("doc_id", "item_id", "offset", "size").agg(
        F.count_distinct("place").alias("n_words"), values.alias("slots"), F.max("literal").alias("literal"))
    consistent = F.size("slots") == F.size(F.array_distinct("slots.item"))
    changed = F.size(F.filter("slots", lambda s: s["item"] != s["doc"]))
    return (found.where(consistent | F.col("literal")).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_words", (F.col("n_words") / F.col("size")).alias("share"),
                                changed.alias("changed_slots"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                **options) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` reports."""
    leaked = find_leaks(docs, benchmark, id_col, text_col, **options).select(
        F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col] == leaked["_leaked"], "left_anti")
