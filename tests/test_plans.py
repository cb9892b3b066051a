"""Physical plan shape: pruned scans, pushed filters, no Python, no pair-producing joins."""

from __future__ import annotations

import pytest

from enquete.plans import audit, hier_dashboard, reports, unit_dashboard, uploads
from tests.conftest import data_root
from tests.helpers import plan_text

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")

QUERIES = [unit_dashboard.axis_scores_all, unit_dashboard.ranking_unit, unit_dashboard.composition_unit,
           unit_dashboard.score_histogram, unit_dashboard.unit_dashboard_refresh,
           hier_dashboard.axis_scores_hier, hier_dashboard.score_rows_hier,
           hier_dashboard.hier_dashboard_refresh,
           
           audit.orphan_counts, audit.data_quality_audit, reports.scores_by_teacher,
           reports.approx_form_score_quantiles_by_course, uploads.ingest_new_rows_only,
           uploads.late_upload_report]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_pair_joins(spark, query):
    plan = plan_text(query(spark, data_root("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_answer_scan_reads_only_needed_columns(spark):
    plan = plan_text(unit_dashboard.axis_scores_all(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<id_pergunta:bigint,resposta:string>" in plan
    assert "PushedFilters: [IsNotNull(id_pergunta)]" in plan


def test_unit_filter_reaches_the_scan(spark):
    plan = plan_text(unit_dashboard.composition_unit(spark, data_root("sf0.001"), "Cursos", "U1"))
    assert "EqualTo(sigla_lotacao,U1)" in plan


def test_global_top_k_is_take_ordered(spark):
    plan = plan_text(unit_dashboard.ranking_course(spark, data_root("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_answers_aggregate_before_any_join(spark):
    # The answer table is reduced (partial aggregate) before meeting a dimension.
    plan = plan_text(hier_dashboard.axis_scores_hier(spark, data_root("sf0.001")), "simple")
    scan = plan.index("f_avaliacao.parquet")
    assert "HashAggregate" in plan[:scan]


ONE_PASS = [unit_dashboard.unit_dashboard_refresh, hier_dashboard.hier_dashboard_refresh,
            
            ]


@pytest.mark.parametrize("query", ONE_PASS, ids=lambda q: q.__name__)
def test_multi_result_jobs_scan_the_answers_once(spark, query):
    # Branches that filter a shared aggregate differently would each rescan the answers,
    # text column included.
    plan = plan_text(query(spark, data_root("sf0.001")))
    assert plan.count("f_avaliacao.parquet]") == 1


def test_option_numbering_has_no_single_partition_window_over_options(spark):
    from enquete.plans import catalog
    plan = plan_text(catalog.options_discipline(spark, data_root("sf0.001")), "simple")
    # The only single-partition window is over the per-partition offsets table.
    assert plan.count("SinglePartition") <= 1 and "__offset" in plan
