"""Secrets in texts: sure ones by pattern, weak ones by the parts found near them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enquete.llm.common import settled, whole


class Part(NamedTuple):
    """A kind of credential part. ``needs``: roles that must be near for it to count."""

    kind: str
    pattern: str
    role: str
    group: int = 0
    min_length: int = 0
    needs: tuple[str, ...] = ()


SURE_PARTS = (
    Part("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", group=2, min_length=6),
    Part("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    Part("hex", r"[0-9a-f]{24,}", "secret"),
)
WEAK_PARTS = (
    # An unlabelled 40-character key: upper case, lower case and digits mixed.
    Part("key", r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])"
         r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", needs=("identifier",)),
    Part("user", r"\b(?i:user(?:name|_?id)?|login|account|client_?id)\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}",
         "identifier", needs=("secret",)),
    Part("endpoint", r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}", "endpoint", needs=("identifier", "secret")),
)
PARTS = SURE_PARTS + WEAK_PARTS


def _lengths(text: Column, rank: int, part: Part) -> Column:
    """Per match of the part, in order: length of the gap before it, of the match, of its value."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
    rows = F.zip_with(F.zip_with(found, value, lambda f, v: F.struct(F.length(f).alias("n"), F.length(v).alias("v"))),
                      F.split(text, part.pattern, -1),
                      lambda m, gap: F.struct(F.lit(rank).alias("rank"), F.length(gap).alias("gap"),
                                              m["n"].alias("n"), m["v"].alias("v")))
    return F.when(text.rlike(part.pattern), rows)


def credential_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     parts: tuple[Part, ...] = PARTS) -> DataFrame:
    """Every match of every part: doc_id, rank (place in ``parts``), start and end.

    Positions count code points from 0, ends are exclusive. They come from running
    sums over the gaps between matches, so a text with many matches costs no more
    per match than one with few.
    """
    text = whole(text_col)
    per_kind = F.array(*[F.coalesce(_lengths(text, i, p), F.array().cast(
        "array<struct<rank:int,gap:int,n:int,v:int>>")) for i, p in enumerate(parts)])
    matches = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("text_no"),
                          F.flatten(per_kind).alias("all")).select("doc_id", "text_no", F.posexplode("all").alias("i", "m"))
    before = Window.partitionBy("text_no", "m.rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    shortest = F.element_at(F.array(*[F.lit(p.min_length) for p in parts]), F.col("rank") + 1)
    return (matches.where("m.n is not null")
            .select("doc_id", "m.rank", "m.v", "m.n", F.sum(F.col("m.gap") + F.col("m.n")).over(before).alias("end"))
            .where(F.col("v") >= shortest)
            .select("doc_id", "rank", (F.col("end") - F.col("n")).alias("start"), "end"))


def link_parts(found: DataFrame, parts: tuple[Part, ...] = PARTS, scope_chars: int = 400) -> DataFrame:
    """The sure parts, and the weak ones whose complements lie within ``scope_chars``.

    An interval join: the text is cut into stretches of ``scope_chars``. Parts are filed
    under every stretch they reach into, and each weak part meets those of all stretches
    from ``scope_chars`` before its start to ``scope_chars`` after its end.
    """
    def looked_up(values) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("rank") + 1)

    def stretches(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / scope_chars), F.floor(last / scope_chars)))

    sure = found.where(~looked_up([bool(p.needs) for p in parts]))
    weak = found.where(looked_up([bool(p.needs) for p in parts]))
    near = found.select(F.col("doc_id").alias("near_doc"), stretches(F.col("start"), F.col("end")).alias("near_stretch"),
                        F.col("start").alias("near_start"), F.col("end").alias("near_end"),
                        looked_up([p.role for p in parts]).alias("near_role"))
    probes = weak.withColumn("stretch", stretches(F.col("start") - scope_chars, F.col("end") + scope_chars))
    met = probes.join(near, F.col("doc_id").eqNullSafe(F.col("near_doc")) & (F.col("stretch") == F.col("near_stretch"))
                      & (F.col("near_start") - F.col("end") <= scope_chars)
                      & (F.col("start") - F.col("near_end") <= scope_chars))
    roles = met.groupBy("doc_id", "rank", "start", "end").agg(F.collect_set("near_role").alias("roles"))
    needs = F.element_at(F.array(*[F.array(*[F.lit(n) for n in p.needs]).cast("array<string>") for p in parts]),
                         F.col("rank") + 1)
    linked = roles.where(F.size(F.array_except(needs, F.col("roles"))) == 0).drop("roles")
    return sure.unionByName(linked)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     scope_chars: int = 400) -> DataFrame:
    """One row per document: doc_id and ``spans``, its credentials in text order.

    A span has start, rank (place in ``PARTS``), end. Null and empty texts have none.
    Rows that repeat an id are read as one document, whose spans are those of all; so are
    rows without an id. The texts are scanned once: the parts found are kept for the joins.
    """
    linked = link_parts(settled(credential_parts(docs, id_col, text_col)), scope_chars=scope_chars)
    spans = linked.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))).alias("spans"))
    ids = docs.select(F.col(id_col).alias("doc_id")).distinct()
    return ids.join(spans, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")).alias("spans"))
