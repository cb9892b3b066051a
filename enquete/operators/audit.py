"""Data-quality audit of the stored answers: answer-text domain, orphan keys,
repeated dimension keys, volume against uploads and survey-type spellings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enquete.functions import (
    KNOWN_ANSWERS, answer_class, answer_form, audit_level, audit_status, narrow_score, strip_spaces,
    three_point_score, wide_score,
)
from enquete.functions.text import python_answer_form
from enquete.operators.scope import SURVEY_TABS
from enquete.sources.contracts import ANSWER_SHEET_MARKERS
from enquete.sources.star import Star

# Foreign keys of the answer table: (entity, answer column, dimension, dimension key).
RELATIONS = (("Cursos", "cod_curso", "d_curso", "cod_curso"),
             ("Disciplinas", "cod_disciplina", "d_disciplina", "cod_disciplina"),
             ("Perguntas", "id_pergunta", "d_pergunta", "id_pergunta"))

NOT_CAPTURED_MARK = "NÃO CAPTURADO"


def answer_audit(fact: DataFrame) -> DataFrame:
    """Rows per distinct raw answer text with its audit status.

    The status is computed after grouping, once per distinct text.
    """
    counted = fact.where(F.col("resposta").isNotNull()).groupBy("resposta").agg(
        F.count(F.lit(1)).alias("qtd"))
    return counted.select("resposta", "qtd", audit_status("resposta").alias("status_validacao"))


def answer_scales(fact: DataFrame) -> DataFrame:
    """Every distinct non-null answer text with its value on each of the five scales.

    Scales are computed after grouping, once per distinct text.
    """
    texts = fact.select("resposta").where(F.col("resposta").isNotNull()).distinct()
    t = strip_spaces("resposta")
    return texts.select("resposta", wide_score(t, trimmed=True).alias("score_amplo"),
                        narrow_score(t, trimmed=True).alias("score_restrito"),
                        three_point_score(t, trimmed=True).alias("nota"),
                        answer_class(t, trimmed=True).alias("classe"),
                        audit_level("resposta").alias("nivel_auditoria"))


def vocabulary_coverage(audit: DataFrame) -> DataFrame:
    """One row: texts and answers outside the audit scale, and whether there are none."""
    missed = F.col("status_validacao").contains(NOT_CAPTURED_MARK)
    agg = audit.agg(F.count(F.when(missed, 1)).alias("textos_nao_capturados"),
                    F.coalesce(F.sum(F.when(missed, F.col("qtd"))), F.lit(0)).cast("long")
                    .alias("respostas_nao_capturadas"))
    return agg.select(F.col("textos_nao_capturados").cast("long"), "respostas_nao_capturadas",
                      (F.col("textos_nao_capturados") == 0).alias("tudo_mapeado"))


def _orphan_keys(star: Star, column: str, dim: str, key: str) -> DataFrame:
    """(key, n): answer keys matching no dimension key, with their answer counts.

    Answers are counted per key before the anti join (map-side first, so a hot
    key costs one row per task) and the join sees one row per distinct key.
    Each relation reads only its own key column of the answers; in a columnar
    table that costs the same bytes as one scan of all the key columns.
    """
    counts = (star.fact.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n")))
    keys = star[dim].select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    return counts.join(keys, column, "left_anti")


def orphan_counts(star: Star) -> DataFrame:
    """Three rows: answers whose non-null key is missing from its dimension."""
    parts = []
    for entity, column, dim, key in RELATIONS:
        n = _orphan_keys(star, column, dim, key).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")
                                                     .alias("orfaos"))
        parts.append(n.select(F.lit(entity).alias("entidade"), F.lit(column).alias("coluna"),
                              "orfaos", (F.col("orfaos") == 0).alias("integro")))
    return reduce(DataFrame.unionByName, parts)


def orphan_samples(star: Star, k: int = 3) -> DataFrame:
    """Up to ``k`` smallest orphan codes per relation (a top-k per relation, then numbered)."""
    parts = []
    for entity, column, dim, key in RELATIONS:
        smallest = _orphan_keys(star, column, dim, key).select(F.col(column).alias("codigo")) \
            .orderBy("codigo").limit(k)
        parts.append(smallest.select(F.lit(entity).alias("entidade"), "codigo"))
    w = Window.partitionBy("entidade").orderBy("codigo")
    return reduce(DataFrame.unionByName, parts).select(
        "entidade", F.row_number().over(w).cast("int").alias("ordem"), "codigo")


def is_answer_sheet(col: str = "aba"):
    """Whether a sheet name, lower-cased, contains an answer-sheet marker ('avalia', 'fato')."""
    low = F.lower(F.col(col))
    return reduce(lambda a, b: a | b, [low.contains(m) for m in ANSWER_SHEET_MARKERS])


def answer_sheet_rows(landing: DataFrame) -> DataFrame:
    """Upload rows of sheets whose name marks them as answer sheets."""
    return landing.where(is_answer_sheet())


def volume_counts(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: upload answer rows, stored answer rows and their difference.

    Both counts come out of one aggregation over a tagged union, so the two
    scans run as one job without a join.
    """
    tagged = (answer_sheet_rows(landing).select(F.lit(1).alias("__src"))
              .unionByName(fact.select(F.lit(2).alias("__src"))))
    agg = tagged.agg(F.count(F.when(F.col("__src") == 1, 1)).cast("long").alias("linhas_fonte"),
                     F.count(F.when(F.col("__src") == 2, 1)).cast("long").alias("linhas_banco"))
    return agg.withColumn("diferenca", F.col("linhas_fonte") - F.col("linhas_banco"))


def volume_reconciliation(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Upload rows versus stored rows with a verdict: ok, perda (loss), duplicacao."""
    d = F.col("diferenca")
    verdict = F.when(d == 0, "ok").when(d > 0, "perda").otherwise("duplicacao")
    return volume_counts(landing, fact).withColumn("veredito", verdict)


def data_quality_audit(star: Star, landing: DataFrame) -> DataFrame:
    """Seven check rows: volume (fonte, banco, diferenca), orphans per relation, domain."""
    vol = volume_counts(landing, star.fact)
    volume = vol.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("item"), F.col(c).alias("valor"))
          for name, c in (("fonte", "linhas_fonte"), ("banco", "linhas_banco"),
                          ("diferenca", "diferenca"))])).alias("x")).select(
        F.lit("volume").alias("verificacao"), "x.item", "x.valor")
    orphans = orphan_counts(star).select(F.lit("orfaos").alias("verificacao"),
                                         F.col("entidade").alias("item"), F.col("orfaos").alias("valor"))
    domain = vocabulary_coverage(answer_audit(star.fact)).select(
        F.lit("dominio").alias("verificacao"), F.lit("nao_capturados").alias("item"),
        F.col("textos_nao_capturados").alias("valor"))
    return volume.unionByName(orphans).unionByName(domain)


# Dimension keys that can repeat, with the answer column that refers to each (None: none does).
DIMENSION_KEYS = (("d_curso", "cod_curso", "cod_curso"), ("d_disciplina", "cod_disciplina", "cod_disciplina"),
                  ("d_pergunta", "id_pergunta", "id_pergunta"), ("d_tipo_pergunta", "tipo_pergunta", None),
                  ("d_unidade", "sigla_lotacao", "sigla_lotacao"))


def dimension_key_repeats(star: Star) -> DataFrame:
    """Dimension keys on two or more rows, with how many answers each multiplies.

    Keys are compared as text (integers in plain decimal). Per relation the
    answers are counted per key first (map-side, one bigint or code column), so
    only per-key counts meet the repeated keys.
    """
    parts = []
    for table, key, answer_col in DIMENSION_KEYS:
        repeated = (star[table].where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("linhas")).where(F.col("linhas") >= 2))
        if answer_col is None:
            counted = repeated.withColumn("respostas", F.lit(0).cast("long"))
        else:
            answers = (star.fact.where(F.col(answer_col).isNotNull()).groupBy(F.col(answer_col).alias(key))
                       .agg(F.count(F.lit(1)).alias("respostas")))
            counted = repeated.join(answers, key, "left").fillna(0, subset=["respostas"])
        parts.append(counted.select(F.lit(table).alias("tabela"), F.col(key).cast("string").alias("chave"),
                                    F.col("linhas").cast("long"), F.col("respostas").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def unmapped_answer_variants(star: Star) -> DataFrame:
    """Unrecognised answer texts whose loose form equals exactly one known answer's.

    The loose form is computed on each unrecognised answer and matched against
    the known answers' forms (a fixed list, broadcast) before anything is
    shuffled, so only near-miss texts reach the count; long free-text comments
    never leave their task.
    """
    forms: dict[str, list[str]] = {}
    for answer in KNOWN_ANSWERS:
        forms.setdefault(python_answer_form(answer), []).append(answer)
    unique = [(form, answers[0]) for form, answers in forms.items() if len(answers) == 1]
    known = F.broadcast(star.spark.createDataFrame(unique, "forma string, sugestao string"))
    unrecognised = star.fact.where(F.col("resposta").isNotNull()
                                   & ~strip_spaces("resposta").isin(*KNOWN_ANSWERS))
    formed = unrecognised.select("resposta", answer_form("resposta").alias("forma"))
    # Null-safe equality (known forms are never null) keeps Catalyst from adding an
    # inferred not-null filter that would evaluate the loose form a second time.
    near = formed.join(known, formed["forma"].eqNullSafe(known["forma"])).select("resposta", "sugestao")
    return near.groupBy("resposta", "sugestao").agg(F.count(F.lit(1)).alias("qtd"))


def survey_type_audit(fact: DataFrame) -> DataFrame:
    """Survey-type spellings with their answer counts and the dashboard tab each falls under."""
    counted = fact.groupBy("tipo_pergunta").agg(F.count(F.lit(1)).alias("respostas"))
    flags = {p: F.col("tipo_pergunta").contains(p) for p in SURVEY_TABS}
    return counted.select("tipo_pergunta", "respostas",
                          flags["Institucional"].alias("institucional"),
                          flags["Cursos"].alias("cursos"), flags["Disciplinas"].alias("disciplinas"),
                          (~flags["Institucional"] & ~flags["Cursos"] & ~flags["Disciplinas"])
                          .alias("orfao"))

