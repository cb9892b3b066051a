"""Dashboard metrics for one selection: axis scores, overall score, composition,
rankings and the three-point score distribution.

Unit selections filter the answers by survey type and unit; hierarchy
selections reach sector, department, course and discipline through the answer's
discipline and that discipline's course. Every function returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.functions import (
    bin_color, priority_band, share_percent, status_color, strip_spaces, three_point_score,
)
from enquete.functions.bands import HISTOGRAM_WIDTH
from enquete.operators import joins
from enquete.operators.scope import Hierarchy, select_answers, type_matches
from enquete.operators.stats import (
    answer_stats, histogram_counts, rounded_mean, sum_stats, three_point_mean, zero_filled,
)
from enquete.operators.topk import top_k
from enquete.sources.star import Star, bounded_broadcast, fits_broadcast

RANKING_SIZE = 8


# ---------------------------------------------------------------- axis scores

def axis_stats(star: Star, answers: DataFrame, keys=()) -> DataFrame:
    """Wide-score sums per (keys, grupo_pergunta), reached through question and category."""
    scored = answers.where(F.col("id_pergunta").isNotNull())
    stats = answer_stats(scored, [*keys, "id_pergunta"], "wide").where(F.col("wide_n") > 0)
    return stats.join(joins.question_axis(star), "id_pergunta")


def discipline_axis_stats(star: Star, answers: DataFrame) -> DataFrame:
    """Wide-score sums per (cod_disciplina, grupo_pergunta).

    Disciplines times questions are about as many as answers, so each answer gets its
    axis first, in the scan tasks, and only disciplines times axes are shuffled. A
    question table too large to broadcast is joined after grouping by question.
    """
    return axis_stats_by(star, answers, "cod_disciplina")


def axis_stats_by(star: Star, answers: DataFrame, *by: str) -> DataFrame:
    """Wide-score statistics per non-null ``by`` and axis, groups without a scored answer left out."""
    answers = answers.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("id_pergunta", *by)]))
    axis, keys = joins.question_axis(star), [*by, "grupo_pergunta"]
    if fits_broadcast(axis):
        return answer_stats(answers.join(F.broadcast(axis), "id_pergunta"), keys, "wide").where(F.col("wide_n") > 0)
    by_question = answer_stats(answers, [*by, "id_pergunta"], "wide").where(F.col("wide_n") > 0)
    return by_question.join(axis, "id_pergunta").groupBy(*keys).agg(*sum_stats("wide"))


def _axis_rows(stats: DataFrame, keys=()) -> DataFrame:
    return (stats.groupBy(*keys, "grupo_pergunta").agg(*sum_stats("wide"))
            .select(*keys, F.col("grupo_pergunta").alias("eixo"), rounded_mean().alias("score"),
                    F.col("wide_n").alias("pontuadas")))


def axis_scores(star: Star, p: str | None = None, u: str | None = None,
                with_counts: bool = False) -> DataFrame:
    """Rounded mean wide score per axis of the answers of type ``p`` in unit ``u``."""
    rows = _axis_rows(axis_stats(star, select_answers(star.fact, p, u)))
    return rows if with_counts else rows.drop("pontuadas")


def selected_answers(star: Star, levels: Hierarchy) -> DataFrame:
    """Answers with a discipline, narrowed to the selection's disciplines when a level is set.

    The selection's discipline codes are a dimension-sized table; the semi join
    (broadcast when small) drops other answers in the scan tasks, so a narrow
    selection aggregates and shuffles only its own answers. Each kept answer
    still meets every matching path later, so fan-out is unchanged.
    """
    answers = star.fact.where(F.col("cod_disciplina").isNotNull())
    if not levels.conditions():
        return answers
    codes = bounded_broadcast(joins.discipline_paths(star, levels).select("cod_disciplina").distinct())
    return answers.join(codes, "cod_disciplina", "left_semi")


def hierarchy_answer_stats(star: Star, levels: Hierarchy, keys, *measures: str) -> DataFrame:
    """Statistics per discipline path of the selection, answers fanned out by path."""
    stats = answer_stats(selected_answers(star, levels), ["cod_disciplina", *keys], *measures)
    return stats.join(joins.discipline_paths(star, levels), "cod_disciplina")


def axis_scores_hier(star: Star, levels: Hierarchy) -> DataFrame:
    """Axis scores of a hierarchy selection (no survey-type filter)."""
    stats = discipline_axis_stats(star, selected_answers(star, levels))
    paths = joins.discipline_paths(star, levels).select("cod_disciplina")
    return _axis_rows(stats.join(paths, "cod_disciplina")).drop("pontuadas")


def overall(axis: DataFrame, keys=()) -> DataFrame:
    """Unweighted mean of rounded axis scores, truncated; 0 and 'red' without axes.

    With ``keys`` one row per key group present in ``axis``; without, one row.
    """
    agg = axis.groupBy(*keys).agg(F.avg("score").alias("m"), F.count("score").alias("n_eixos"))
    media = F.coalesce(F.col("m").cast("int"), F.lit(0))
    out = agg.select(*keys, media.alias("media_geral"), F.col("n_eixos").cast("int").alias("n_eixos"))
    if not keys:
        # A global aggregate always yields one row, zeros included.
        out = out.select("media_geral", F.coalesce("n_eixos", F.lit(0)).alias("n_eixos"))
    return out.select(*keys, "media_geral", status_color("media_geral").alias("status"), "n_eixos")


def axis_bands(axis: DataFrame, direction: str = "desc") -> DataFrame:
    """Axis scores with their priority band, numbered in the requested score order."""
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    score = F.col("score").asc() if direction == "asc" else F.col("score").desc()
    banded = axis.select("eixo", "score", priority_band("score").alias("faixa"))
    w = F.row_number().over(_whole(score, F.col("eixo").asc_nulls_last()))
    return banded.select(w.cast("int").alias("posicao"), "eixo", "score", "faixa")


def _whole(*order):
    from pyspark.sql import Window
    # Axis lists are a handful of rows: one small ordered partition.
    return Window.partitionBy(F.lit(0)).orderBy(*order)


_TOTALS = ("n", "n_pos", "n_neu", "n_neg", "nota_n", "nota_sum")


def headline(star: Star, stats: DataFrame, in_totals: Column | None = None) -> DataFrame:
    """One row: overall score, composition counts, mean three-point score, axis count.

    ``stats`` holds per-question statistics (one or more rows per question);
    ``in_totals`` marks the rows counted in the composition and distribution
    (all rows when None), while axis scores use every row. The plan is one
    linear pipeline: questions are left-joined to their axis, folded per axis,
    then folded into one row by conditional aggregates. No branch filters the
    shared aggregate, so the answers are scanned and shuffled once. A question
    stored several times scores each of its axes as often, but only its first
    match enters the totals.
    """
    counted = F.lit(True) if in_totals is None else in_totals
    axes = joins.question_axis(star).groupBy("id_pergunta").agg(
        F.collect_list(F.struct("grupo_pergunta", F.lit(True).alias("k"))).alias("__axes"))
    matched = stats.join(axes, "id_pergunta", "left")
    matched = matched.select(*stats.columns, F.posexplode_outer("__axes").alias("__match", "__axis")).select(
        *stats.columns, "__match", F.col("__axis.grupo_pergunta").alias("grupo_pergunta"), F.col("__axis.k").alias("__k"))
    counted &= F.coalesce(F.col("__match"), F.lit(0)) == 0
    per_axis = (matched
                .groupBy("grupo_pergunta", "__k")
                .agg(F.sum("wide_sum").alias("wide_sum"), F.sum("wide_n").alias("wide_n"),
                     *[F.sum(F.when(counted, F.col(c))).alias(c) for c in _TOTALS]))
    score = F.when(F.coalesce(F.col("__k"), F.lit(False)) & (F.col("wide_n") > 0), rounded_mean())
    agg = per_axis.agg(F.avg(score).alias("m"), F.count(score).alias("n_eixos"),
                       *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _TOTALS[:-1]],
                       F.sum("nota_sum").alias("nota_sum"))
    return agg.select(F.coalesce(F.col("m").cast("int"), F.lit(0)).alias("media_geral"),
                      *_composition_cols(), three_point_mean().alias("media_notas"),
                      F.col("n_eixos").cast("int").alias("n_eixos"))


def unit_headline(star: Star, p: str | None, u: str | None) -> DataFrame:
    """Headline figures of the unit dashboard from one pass over the unit's answers.

    Statistics are gathered per (question, whether the survey type matches
    ``p``): axes use every row (they ignore the survey type), counts only the
    matching ones.
    """
    matches = type_matches(p) if p is not None else F.lit(True)
    stats = answer_stats(select_answers(star.fact, None, u),
                         ["id_pergunta", F.coalesce(matches, F.lit(False)).alias("__p")],
                         "wide", "rows", "classes", "three_point")
    return headline(star, stats, F.col("__p"))


def hier_headline(star: Star, levels: Hierarchy) -> DataFrame:
    """Headline figures of the discipline dashboard for a hierarchy selection.

    Statistics per (discipline, question) are joined to the selection's paths
    (an answer counts once per matching path) and folded as in :func:`headline`.
    """
    stats = answer_stats(selected_answers(star, levels),
                         ["cod_disciplina", "id_pergunta"], "wide", "rows", "classes", "three_point")
    joined = stats.join(joins.discipline_paths(star, levels).select("cod_disciplina"), "cod_disciplina")
    return headline(star, joined)


# ---------------------------------------------------------------- composition

COMPOSITION = ("total", "concordo", "neutro", "discordo")


def _composition_cols() -> list:
    return [F.col("n").alias("total"), F.col("n_pos").alias("concordo"),
            F.col("n_neu").alias("neutro"), F.col("n_neg").alias("discordo")]


def composition(star: Star, p: str | None = None, u: str | None = None) -> DataFrame:
    """One row: all answers of the selection and its positive, neutral and negative counts."""
    stats = answer_stats(select_answers(star.fact, p, u), [], "rows", "classes")
    return zero_filled(stats, "rows", "classes").select(*_composition_cols())


def composition_hier(star: Star, levels: Hierarchy) -> DataFrame:
    """Composition of a hierarchy selection, answers fanned out by discipline path."""
    stats = hierarchy_answer_stats(star, levels, [], "rows", "classes")
    return zero_filled(stats.agg(*sum_stats("rows", "classes")), "rows", "classes").select(
        *_composition_cols())


def composition_shares(comp: DataFrame) -> DataFrame:
    """Three rows (Concordo, Neutro, Discordo) with count and exact percent of the total."""
    parts = F.array(*[F.struct(F.lit(name).alias("classe"), F.col(c).alias("quantidade"))
                      for name, c in (("Concordo", "concordo"), ("Neutro", "neutro"),
                                      ("Discordo", "discordo"))])
    exploded = comp.where(F.col("total") > 0).select("total", F.explode(parts).alias("x"))
    return exploded.select("x.classe", "x.quantidade",
                           share_percent("x.quantidade", "total").alias("percentual"))


# ---------------------------------------------------------------- rankings

def _ranking(stats: DataFrame, dim: DataFrame, key: str, label: str, k: int) -> DataFrame:
    grouped = (stats.join(dim, key).groupBy(label).agg(*sum_stats("narrow"))
               .where(F.col("narrow_n") > 0)
               .select(F.col(label).alias("label"), rounded_mean("narrow").alias("valor")))
    return top_k(grouped, k).select(F.col("posicao").cast("int"), "label", "valor")


def _narrow_by(answers: DataFrame, key: str) -> DataFrame:
    return answer_stats(answers.where(F.col(key).isNotNull()), [key], "narrow").where(
        F.col("narrow_n") > 0)


def ranking_unit(star: Star, p: str | None = "Institucional", u: str | None = None,
                 k: int = RANKING_SIZE) -> DataFrame:
    """Top managing bodies by rounded mean narrow score of their units' answers."""
    stats = _narrow_by(select_answers(star.fact, p, u), "sigla_lotacao")
    return _ranking(stats, joins.unit_bodies(star), "sigla_lotacao", "unidade_gestora", k)


def ranking_course(star: Star, p: str | None = "Cursos", u: str | None = None,
                   k: int = RANKING_SIZE) -> DataFrame:
    """Top course names by rounded mean narrow score, by the answer's own course code."""
    stats = _narrow_by(select_answers(star.fact, p, u), "cod_curso")
    return _ranking(stats, joins.answer_courses(star), "cod_curso", "curso", k)


def ranking_course_by_sector(star: Star, p: str | None = "Cursos", k: int = RANKING_SIZE) -> DataFrame:
    """Top course names of every academic sector in one job (a null sector is one group).

    Narrow-score statistics per course code (the answer's own course) meet the
    course table once; the ranking is a per-sector ``row_number() <= k``, which
    Spark limits per task before the window's shuffle.
    """
    stats = _narrow_by(select_answers(star.fact, p, None), "cod_curso")
    courses = star["d_curso"].select("cod_curso", "curso", F.col("setor_curso").alias("setor"))
    grouped = (stats.join(courses, "cod_curso").groupBy("setor", "curso").agg(*sum_stats("narrow"))
               .where(F.col("narrow_n") > 0)
               .select("setor", F.col("curso").alias("label"), rounded_mean("narrow").alias("valor")))
    ranked = top_k(grouped, k, partition=("setor",))
    return ranked.select("setor", F.col("posicao").cast("int"), "label", "valor")


def ranking_discipline(star: Star, p: str | None = "Disciplinas", u: str | None = None,
                       k: int = RANKING_SIZE) -> DataFrame:
    """Top discipline names by rounded mean narrow score."""
    stats = _narrow_by(select_answers(star.fact, p, u), "cod_disciplina")
    return _ranking(stats, joins.discipline_names(star), "cod_disciplina", "nome_disciplina", k)


def ranking_hier(star: Star, levels: Hierarchy, k: int = RANKING_SIZE) -> DataFrame:
    """Top discipline names of a hierarchy selection (no survey-type filter)."""
    stats = _narrow_by(selected_answers(star, levels), "cod_disciplina")
    paths = joins.discipline_paths(star, levels).select("cod_disciplina", "nome_disciplina")
    return _ranking(stats, paths, "cod_disciplina", "nome_disciplina", k)


# Titles of the dashboard ranking chosen by survey-type text.
RANKING_TITLES = {"unit": "Satisfação por Unidade", "course": "Top Cursos",
                  "discipline": "Top Disciplinas"}


def ranking_choice(p: str) -> str:
    """Which ranking the dashboard shows for a survey-type text."""
    if "Institucional" in p:
        return "unit"
    if "Curso" in p:
        return "course"
    return "discipline"


def ranking_dispatch(star: Star, p: str, u: str | None = None, k: int = RANKING_SIZE) -> DataFrame:
    """The ranking the survey-type text selects, with its title."""
    choice = ranking_choice(p)
    fn = {"unit": ranking_unit, "course": ranking_course, "discipline": ranking_discipline}[choice]
    return fn(star, p, u, k).select(F.lit(RANKING_TITLES[choice]).alias("titulo"), "*")


# ---------------------------------------------------------------- distribution

def score_rows(star: Star, p: str | None = None, u: str | None = None) -> DataFrame:
    """One three-point score per scored answer of the selection (a multiset)."""
    nota = three_point_score(strip_spaces("resposta"), trimmed=True)
    return select_answers(star.fact, p, u).select(nota.alias("nota")).where(F.col("nota").isNotNull())


def score_rows_hier(star: Star, levels: Hierarchy) -> DataFrame:
    """Three-point scores of a hierarchy selection, one per joined answer row.

    The selection's discipline codes are reduced to (code, number of matching
    path rows), so the answer table joins a table with one row per code and
    each answer is repeated by that multiplicity.
    """
    codes = bounded_broadcast(joins.key_multiplicity(joins.discipline_paths(star, levels), "cod_disciplina"))
    nota = three_point_score(strip_spaces("resposta"), trimmed=True)
    scored = (star.fact.select("cod_disciplina", nota.alias("nota"))
              .where(F.col("nota").isNotNull() & F.col("cod_disciplina").isNotNull()))
    return joins.repeat_by_multiplicity(scored.join(codes, "cod_disciplina")).select("nota")


def score_summary(star: Star, p: str | None = None, u: str | None = None) -> DataFrame:
    """One row of three-point statistics of a unit selection."""
    stats = answer_stats(select_answers(star.fact, p, u), [], "three_point")
    return zero_filled(stats, "three_point")


def score_summary_hier(star: Star, levels: Hierarchy) -> DataFrame:
    """One row of three-point statistics of a hierarchy selection."""
    stats = hierarchy_answer_stats(star, levels, [], "three_point")
    return zero_filled(stats.agg(*sum_stats("three_point")), "three_point")


def score_mean(summary: DataFrame) -> DataFrame:
    """media (0.0 when nothing is scored) and n_notas."""
    return summary.select(three_point_mean().alias("media"), F.col("nota_n").alias("n_notas"))


def score_mean_bins(summary: DataFrame) -> DataFrame:
    """media, n_notas and the five histogram counts as an array."""
    return summary.select(three_point_mean().alias("media"), F.col("nota_n").alias("n_notas"),
                          histogram_counts().alias("bins"))


def histogram(summary: DataFrame) -> DataFrame:
    """Five rows, one per bin over [0, 100], zero counts included."""
    counts = summary.select(F.posexplode(histogram_counts()).alias("bin", "quantidade"))
    return counts.select(F.col("bin").cast("int").alias("bin"),
                         (F.col("bin") * HISTOGRAM_WIDTH).cast("double").alias("inicio"),
                         (F.col("bin") * HISTOGRAM_WIDTH + HISTOGRAM_WIDTH).cast("double").alias("fim"),
                         "quantidade")


def histogram_colors(hist: DataFrame) -> DataFrame:
    """Histogram bins with the colour class of their centre."""
    centre = (F.col("bin") * HISTOGRAM_WIDTH + HISTOGRAM_WIDTH / 2).cast("double")
    return hist.select("bin", centre.alias("centro"), bin_color(centre).alias("cor"), "quantidade")

