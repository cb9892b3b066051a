"""Dashboard queries for a chosen unit or hierarchy selection equal their SQL.

A selection is a restriction of the rows the unfiltered SQL joins: a unit
restricts the answer table, and a (sector, department) selection restricts the
discipline table to rows of that department whose own course lies in that
sector. So each query's own SQL runs unchanged over views restricted that way.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from enquete.plans import hier_dashboard, unit_dashboard
from tests.conftest import STAR_TABLES, _norm, data_root, rows_of

UNIT_QUERIES = ["axis_scores_unit", "axis_bands", "overall_score", "composition_unit", "composition_shares",
                "ranking_unit", "ranking_course", "ranking_discipline", "score_rows", "score_mean",
                "score_histogram", "histogram_bin_colors", "unit_dashboard_refresh"]
HIER_QUERIES = ["axis_scores_hier", "overall_score_hier", "composition_hier", "ranking_hier",
                "score_rows_hier", "score_mean_hier", "hier_dashboard_refresh"]


def _restricted(root: str, where: dict[str, str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAR_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        cond = f" WHERE {where[t]}" if t in where else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}'){cond}")
    return con


def _sql_rows(con, sql) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    path = data_root(request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} dataset")
    return path


@pytest.fixture(scope="module")
def busiest_unit(root):
    con = _restricted(root, {})
    return con.execute("""SELECT sigla_lotacao FROM f_avaliacao WHERE sigla_lotacao IS NOT NULL
                          GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1""").fetchone()[0]


@pytest.fixture(scope="module")
def busiest_pair(root):
    con = _restricted(root, {})
    return con.execute("""SELECT k.setor_curso, d.departamento FROM f_avaliacao f
                          JOIN d_disciplina d ON f.cod_disciplina = d.cod_disciplina
                          JOIN d_curso k ON d.cod_curso = k.cod_curso
                          WHERE k.setor_curso IS NOT NULL AND d.departamento IS NOT NULL
                          GROUP BY 1, 2 ORDER BY COUNT(*) DESC, 1, 2 LIMIT 1""").fetchone()


@pytest.mark.parametrize("name", UNIT_QUERIES)
def test_unit_selection_equals_sql_over_the_unit(spark, root, busiest_unit, name):
    got = rows_of(getattr(unit_dashboard, name)(spark, root, u=busiest_unit))
    con = _restricted(root, {"f_avaliacao": f"sigla_lotacao = {_literal(busiest_unit)}"})
    assert got == _sql_rows(con, getattr(unit_dashboard, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", HIER_QUERIES)
def test_hierarchy_selection_equals_sql_over_the_selection(spark, root, busiest_pair, name):
    setor, departamento = busiest_pair
    got = rows_of(getattr(hier_dashboard, name)(spark, root, setor=setor, departamento=departamento))
    in_sector = f"SELECT cod_curso FROM read_parquet('{os.path.join(root, 'd_curso.parquet')}') " \
                f"WHERE setor_curso = {_literal(setor)}"
    con = _restricted(root, {"d_disciplina": f"departamento = {_literal(departamento)} "
                                             f"AND cod_curso IN ({in_sector})"})
    assert got == _sql_rows(con, getattr(hier_dashboard, name.upper() + "_SQL"))


def test_cascading_options_for_a_chosen_parent_equal_sql(spark, root, busiest_pair):
    from enquete.plans import catalog

    setor, departamento = busiest_pair
    in_sector = {"d_curso": f"setor_curso = {_literal(setor)}"}
    both = {**in_sector, "d_disciplina": f"departamento = {_literal(departamento)}"}
    cases = [(catalog.options_department(spark, root, setor), in_sector, catalog.OPTIONS_DEPARTMENT_SQL),
             (catalog.options_course(spark, root, setor, departamento), both, catalog.OPTIONS_COURSE_SQL),
             (catalog.options_discipline(spark, root, setor, departamento), both,
              catalog.OPTIONS_DISCIPLINE_SQL)]
    for got, where, sql in cases:
        assert rows_of(got) == _sql_rows(_restricted(root, where), sql)


def test_blank_or_unknown_parent_choices(spark, root):
    from enquete.plans import catalog

    everything = rows_of(catalog.options_department(spark, root))
    assert rows_of(catalog.options_department(spark, root, "")) == everything
    assert rows_of(catalog.options_department(spark, root, None)) == everything
    assert rows_of(catalog.options_department(spark, root, "Setor que não existe")) == Counter({(0, "Todos"): 1})
    # Below the first level a blank choice matches no path.
    assert rows_of(catalog.options_course(spark, root, None, "Todos")) == Counter({(0, "Todos"): 1})
    assert rows_of(catalog.options_discipline(spark, root, "Todos", "", "Todos")) == Counter({(0, "Todas"): 1})
