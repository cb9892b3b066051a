"""Dashboard metrics on hand-made answers (all rows below are made up for the tests)."""

from __future__ import annotations

from enquete.operators import metrics
from enquete.operators.scope import Hierarchy
from tests.helpers import answer, star


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_axis_score_rounds_half_to_even(spark):
    # Means 0.5, 1.5 and 2.5 on three axes (questions 1, 2, 3).
    answers = ([answer("Sim", 1)] * 1 + [answer("Não", 1)] * 199
               + [answer("Sim", 2)] * 3 + [answer("Não", 2)] * 197
               + [answer("Sim", 3)] * 5 + [answer("Não", 3)] * 195)
    s = star(spark, answers, categories=[("A", "Eixo A"), ("B", "Eixo B"), ("C", "Eixo C")],
             questions=[(1, 1, "A", "q"), (2, 2, "B", "q"), (3, 3, "C", "q")])
    assert rows(metrics.axis_scores(s)) == [("Eixo A", 0), ("Eixo B", 2), ("Eixo C", 2)]


def test_overall_truncates_and_bands(spark):
    # Axis scores 59 and 60 → mean 59.5 → 59, red.
    answers = ([answer("Sim", 1)] * 59 + [answer("Não", 1)] * 41
               + [answer("Sim", 2)] * 60 + [answer("Não", 2)] * 40)
    s = star(spark, answers)
    assert rows(metrics.overall(metrics.axis_scores(s))) == [(59, "red", 2)]


def test_spaces_case_and_unmapped(spark):
    nbsp_sim = "\u00a0Sim\u2003"
    answers = [answer(" Sim ", 1), answer(nbsp_sim, 1), answer("sim", 1), answer("Regular", 2)]
    s = star(spark, answers)
    # 'sim' is not scored; the axis with only 'Regular' is absent.
    assert rows(metrics.axis_scores(s, with_counts=True)) == [("Infraestrutura", 100, 2)]


def test_neutral_and_indifferent(spark):
    answers = [answer("Neutro", 1), answer("Indiferente", 1), answer("Bom", 1)]
    s = star(spark, answers)
    assert rows(metrics.axis_scores(s)) == [("Infraestrutura", 100)]
    assert rows(metrics.composition(s)) == [(3, 1, 2, 0)]
    assert rows(metrics.score_rows(s)) == [(50.0,)]
    # 'Bom' counts in the axis score but not in the narrow-scale rankings.
    assert rows(metrics.ranking_unit(s, None)) == []


def test_empty_scope_gives_zeros(spark):
    s = star(spark, [answer("Sim", 1, unit="U1")])
    assert rows(metrics.composition(s, None, "U9")) == [(0, 0, 0, 0)]
    assert rows(metrics.axis_scores(s, None, "U9")) == []
    assert rows(metrics.overall(metrics.axis_scores(s, None, "U9"))) == [(0, "red", 0)]
    assert rows(metrics.score_mean(metrics.score_summary(s, None, "U9"))) == [(0.0, 0)]
    assert rows(metrics.histogram(metrics.score_summary(s, None, "U9"))) == [
        (b, 20.0 * b, 20.0 * b + 20, 0) for b in range(5)]


def test_null_unit_in_all_units_only(spark):
    s = star(spark, [answer("Sim", unit=None), answer("Não", unit="U1")])
    assert rows(metrics.composition(s, None, "Todos")) == [(2, 1, 0, 1)]
    assert rows(metrics.composition(s, None, "U1")) == [(1, 0, 0, 1)]


def test_repeated_unit_rows_multiply_answers(spark):
    units = [("U1", "Reitoria", "A"), ("U1", "Reitoria", "B"), ("U2", "Outra", "C")]
    s = star(spark, [answer("Sim", unit="U1"), answer("Não", unit="U2"), answer("Não", unit="U2")],
             units=units)
    assert rows(metrics.ranking_unit(s, None)) == [(1, "Reitoria", 100), (2, "Outra", 0)]


def test_ranking_ties_by_label_and_top_eight(spark):
    disciplines = [(i, f"D{i}", 1, "Dep", 1, "Presencial") for i in range(1, 10)]
    s = star(spark, [answer("Sim", disc=i, tipo="Avaliação de Disciplinas") for i in range(1, 10)],
             disciplines=disciplines)
    got = rows(metrics.ranking_discipline(s))
    assert got == [(i, f"D{i}", 100) for i in range(1, 9)]


def test_three_point_histogram_edges(spark):
    s = star(spark, [answer("Discordo"), answer("Neutro"), answer("Concordo"), answer("Concordo")])
    hist = rows(metrics.histogram(metrics.score_summary(s)))
    assert [(b, q) for b, _, _, q in hist] == [(0, 1), (1, 0), (2, 1), (3, 0), (4, 2)]
    assert rows(metrics.score_mean(metrics.score_summary(s))) == [(62.5, 4)]


def test_hierarchy_fan_out_and_filters(spark):
    # Discipline 10 appears twice (two teachers): its answers count twice.
    disciplines = [(10, "Anatomia", 1, "Morfologia", 100, "Presencial"),
                   (10, "Anatomia", 1, "Morfologia", 101, "EaD"),
                   (20, "Penal", 2, "Direito Público", 200, "EaD")]
    s = star(spark, [answer("Sim", disc=10), answer("Não", disc=20)], disciplines=disciplines)
    everything = Hierarchy()
    assert rows(metrics.composition_hier(s, everything)) == [(3, 2, 0, 1)]
    assert rows(metrics.composition_hier(s, Hierarchy(setor="Humanas"))) == [(1, 0, 0, 1)]
    assert rows(metrics.score_rows_hier(s, everything)) == [(0.0,), (100.0,), (100.0,)]
    assert rows(metrics.ranking_hier(s, everything)) == [(1, "Anatomia", 100), (2, "Penal", 0)]
    assert rows(metrics.composition_hier(s, Hierarchy(setor="Nenhum"))) == [(0, 0, 0, 0)]


def test_axis_bands_order(spark):
    answers = ([answer("Sim", 1)] * 80 + [answer("Não", 1)] * 20
               + [answer("Sim", 2)] * 50 + [answer("Não", 2)] * 50)
    s = star(spark, answers)
    axis = metrics.axis_scores(s)
    assert rows(metrics.axis_bands(axis, "desc")) == [(1, "Infraestrutura", 80, "Médio"),
                                                      (2, "Didática", 50, "Crítico")]
    assert rows(metrics.axis_bands(axis, "asc")) == [(1, "Didática", 50, "Crítico"),
                                                     (2, "Infraestrutura", 80, "Médio")]


def test_composition_shares(spark):
    s = star(spark, [answer("Sim")] * 49 + [answer("Regular")] * 351)
    shares = rows(metrics.composition_shares(metrics.composition(s)))
    assert shares == [("Concordo", 49, 12.2), ("Discordo", 0, 0.0), ("Neutro", 0, 0.0)]


def test_dashboard_totals_count_answers_to_a_repeated_question_once(spark):
    questions = [(1, 1, "Infra", "Salas?"), (1, 1, "Infra", "Salas?"), (2, 2, "Did", "Aulas?")]
    s = star(spark, [answer("Sim"), answer("Não", 2), answer("Sim", 1)], questions=questions)
    head = metrics.unit_headline(s, None, None).first()
    assert head["total"] == 3
    assert metrics.hier_headline(s, metrics.Hierarchy()).first()["total"] == 3


def test_a_backslash_in_the_survey_type_is_an_ordinary_character(spark):
    s = star(spark, [answer("Sim", tipo="a\\b"), answer("Sim", tipo="ab")])
    assert metrics.select_answers(s.fact, "a\\b").count() == 1
