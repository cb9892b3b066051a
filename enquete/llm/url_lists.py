"""Dated URL lists applied to captures as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enquete.llm.common import join_groups, whole


def host_of(url: str) -> Column:
    """Host of a URL in lower case, without user, port and final dot; empty if there is none."""
    return F.lower(F.regexp_extract(whole(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1))


def list_periods(entries: DataFrame) -> DataFrame:
    """Validity intervals of dated list entries: domain, action, since, until.

    ``entries`` has domain, action ('block', 'allow' or 'remove') and listed_at. An
    entry holds until the next one of its domain, the last without end. Of several
    entries of one domain and time, 'block' wins over 'allow' over 'remove'. Entries
    without domain, action or time are ignored. Domains fold case and a final dot.
    """
    strength = F.array_position(F.array(*[F.lit(a) for a in ("remove", "allow", "block")]), F.col("action"))
    known = (entries.select(F.lower(F.regexp_replace("domain", r"\.$", "")).alias("domain"),
                            F.lower("action").alias("action"), "listed_at")
             .where("domain is not null and listed_at is not null").where(strength > 0)
             .groupBy("domain", "listed_at").agg(F.max_by("action", strength).alias("action")))
    following = Window.partitionBy("domain").orderBy("listed_at")
    return (known.withColumn("until", F.lead("listed_at").over(following)).where("action != 'remove'")
            .select("domain", "action", F.col("listed_at").alias("since"), "until"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per capture with the list entry in force when it was fetched.

    A host is looked up with each of its parent domains (a.b.org, b.org, org) by an
    equality join whose interval condition keeps the entry then in force. The longest
    domain decides, so an allowed subdomain of a blocked domain passes. Lookups of a
    busy domain are dealt over several tasks.

    Captures without a host or a time match nothing and are not blocked. Rows that
    repeat id, URL and time give one row. Returns the id, host, fetch time, domain and
    action of the deciding entry (null without one) and blocked.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (captures.select(F.col(id_col).alias("capture"), host_of(url_col).alias("host"),
                             F.col(time_col).alias("fetched"))
             .withColumn("domain", F.explode(parents)))
    in_force = (F.col("fetched") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    met = join_groups(asked, list_periods(entries), "domain", ["capture", "fetched"], extra=in_force)
    decided = met.groupBy("capture", "host", "fetched").agg(
        F.max_by(F.when(F.col("action").isNotNull(), F.struct("domain", "action")),
                 F.when(F.col("action").isNotNull(), F.length("domain"))).alias("entry"))
    return decided.select(
        F.col("capture").alias(id_col), "host", F.col("fetched").alias(time_col), "entry.domain", "entry.action",
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"))
