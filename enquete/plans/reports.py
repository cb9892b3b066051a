"""Score and volume reports: breakdowns by course, department, modality,
teacher, question, form, year and unit, the course volume top ten, and
approximate distinct counts and quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.operators import comparisons, metrics, reports
from enquete.plans.sql_terms import NARROW, THREE_POINT, TRIMMED, WIDE, rounded, trimmed
from enquete.sources import load_star

HIER = ("f_avaliacao", "d_disciplina")
AXIS = ("f_avaliacao", "d_pergunta", "d_tipo_pergunta")


def scores_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Score per course reached through the answer's discipline."""
    return reports.scores_by_course(load_star(spark, root, HIER + ("d_curso",)))


def scores_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Score per department."""
    return reports.scores_by_department(load_star(spark, root, HIER))


def scores_by_modality(spark: SparkSession, root: str) -> DataFrame:
    """Score per teaching modality (in person, distance, blended, as stored)."""
    return reports.scores_by_modality(load_star(spark, root, HIER))


def scores_by_modality_folded(spark: SparkSession, root: str) -> DataFrame:
    """Score per teaching modality, spellings differing only in case or spaces counted together."""
    return reports.scores_by_modality_folded(load_star(spark, root, HIER))


def ranking_course_by_sector(spark: SparkSession, root: str, p: str = "Cursos") -> DataFrame:
    """Top eight courses of every academic sector by rounded mean narrow score."""
    return metrics.ranking_course_by_sector(load_star(spark, root, ("f_avaliacao", "d_curso")), p)


def scores_by_teacher(spark: SparkSession, root: str) -> DataFrame:
    """Score per teacher of the answered disciplines."""
    return reports.scores_by_teacher(load_star(spark, root, HIER))


def axis_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely every two axes move together over survey forms."""
    return reports.axis_correlations(load_star(spark, root, AXIS))


def teacher_department_report(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's score per axis beside the department's, and the teacher's place in it."""
    return reports.teacher_department_report(load_star(spark, root, AXIS + ("d_disciplina",)))


def adjusted_course_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each course's score corrected for how favourably its questions are answered everywhere."""
    return comparisons.adjusted_course_scores(load_star(spark, root, ("f_avaliacao",)).fact)


def course_differences(spark: SparkSession, root: str) -> DataFrame:
    """Which courses' axis scores differ from all others by more than chance."""
    return comparisons.course_differences(load_star(spark, root, AXIS))


def axis_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Axis scores per survey year."""
    return reports.axis_trend_by_year(load_star(spark, root, ("f_avaliacao", "d_pergunta", "d_tipo_pergunta")))


def unit_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Mean wide score per unit and year and its change from the previous year with data."""
    return reports.unit_year_change(load_star(spark, root, ("f_avaliacao",)))


def question_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score per question with its category and axis."""
    return reports.question_scores(load_star(spark, root, ("f_avaliacao", "d_pergunta", "d_tipo_pergunta")))


def form_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per survey form: answers, wide score, three-point mean and blank answers."""
    return reports.form_scores(load_star(spark, root, ("f_avaliacao",)).fact)


def answer_store_by_year_unit(spark: SparkSession, root: str) -> DataFrame:
    """Answer volume and scored share per year and unit."""
    return reports.answer_store_by_year_unit(load_star(spark, root, ("f_avaliacao",)).fact)


def course_volume_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten courses with the most stored answers (answer's own course code)."""
    return reports.course_volume_top(load_star(spark, root, ("f_avaliacao", "d_curso")), 10)


def approx_distinct_forms_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct survey forms and exact answers per unit and year."""
    return reports.approx_distinct_forms(load_star(spark, root, ("f_avaliacao",)).fact)


def approx_form_score_quantiles_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of survey-form scores per course."""
    return reports.approx_form_score_quantiles(load_star(spark, root, ("f_avaliacao",)).fact)


# ---------------------------------------------------------------- reference SQL

def _f(term: str) -> str:
    return term.replace("resposta", "f.resposta")


_DISC = "FROM f_avaliacao f JOIN d_disciplina d ON f.cod_disciplina = d.cod_disciplina"
_SCORED = f"COUNT(*)::BIGINT AS respostas, COUNT({_f(WIDE)})::BIGINT AS pontuadas, {rounded('AVG(' + _f(WIDE) + ')')} AS score"

SCORES_BY_COURSE_SQL = f"""
SELECT k.cod_curso, k.curso, k.setor_curso AS setor, {_SCORED}
{_DISC} JOIN d_curso k ON d.cod_curso = k.cod_curso GROUP BY k.cod_curso, k.curso, k.setor_curso
"""

SCORES_BY_DEPARTMENT_SQL = f"SELECT d.departamento, {_SCORED} {_DISC} GROUP BY d.departamento"
SCORES_BY_MODALITY_SQL = f"SELECT d.modalidade, {_SCORED} {_DISC} GROUP BY d.modalidade"
_FOLDED = " ".join(f"WHEN lower({trimmed('modalidade')}) = '{m.lower()}' THEN '{m}'"
                   for m in reports.MODALITIES)
SCORES_BY_MODALITY_FOLDED_SQL = f"""
SELECT d.modalidade, COUNT(DISTINCT d.raw)::BIGINT AS grafias, {_SCORED}
FROM f_avaliacao f JOIN (SELECT cod_disciplina, modalidade AS raw,
                                CASE {_FOLDED} ELSE modalidade END AS modalidade FROM d_disciplina) d
  ON f.cod_disciplina = d.cod_disciplina
GROUP BY d.modalidade
"""
RANKING_COURSE_BY_SECTOR_SQL = f"""
SELECT setor, posicao, label, valor FROM (
  SELECT setor, label, valor,
         CAST(ROW_NUMBER() OVER (PARTITION BY setor ORDER BY valor DESC, label ASC NULLS LAST) AS INTEGER)
           AS posicao
  FROM (SELECT k.setor_curso AS setor, k.curso AS label, {rounded('AVG(' + _f(NARROW) + ')')} AS valor
        FROM f_avaliacao f JOIN d_curso k ON f.cod_curso = k.cod_curso
        WHERE f.tipo_pergunta LIKE '%Cursos%'
        GROUP BY k.setor_curso, k.curso HAVING COUNT({_f(NARROW)}) > 0))
WHERE posicao <= 8
"""
SCORES_BY_TEACHER_SQL = f"""
SELECT d.cod_prof, COUNT(DISTINCT d.cod_disciplina)::BIGINT AS disciplinas, {_SCORED}
{_DISC} WHERE d.cod_prof IS NOT NULL GROUP BY d.cod_prof
"""

AXIS_TREND_BY_YEAR_SQL = f"""
SELECT ano, eixo, {rounded('AVG(s)')} AS score, COUNT(s)::BIGINT AS pontuadas FROM (
  SELECT f.ano, c.grupo_pergunta AS eixo, {_f(WIDE)} AS s FROM f_avaliacao f
  JOIN d_pergunta q ON f.id_pergunta = q.id_pergunta JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta
) GROUP BY ano, eixo HAVING COUNT(s) > 0
"""

UNIT_YEAR_CHANGE_SQL = f"""
WITH y AS (SELECT sigla_lotacao, ano, AVG({WIDE})::DOUBLE AS media FROM f_avaliacao
           WHERE sigla_lotacao IS NOT NULL AND ano IS NOT NULL
           GROUP BY sigla_lotacao, ano HAVING COUNT({WIDE}) > 0)
SELECT a.sigla_lotacao, a.ano, a.media, p.ano AS ano_anterior, a.media - p.media AS variacao
FROM y a LEFT JOIN y p ON p.sigla_lotacao = a.sigla_lotacao
 AND p.ano = (SELECT MAX(ano) FROM y z WHERE z.sigla_lotacao = a.sigla_lotacao AND z.ano < a.ano)
"""

QUESTION_SCORES_SQL = f"""
SELECT q.id_pergunta, q.pergunta, q.tipo_pergunta, c.grupo_pergunta AS eixo, {_SCORED}
FROM f_avaliacao f JOIN d_pergunta q ON f.id_pergunta = q.id_pergunta
LEFT JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta
GROUP BY q.id_pergunta, q.pergunta, q.tipo_pergunta, c.grupo_pergunta
"""

FORM_SCORES_SQL = f"""
SELECT id_pesquisa, COUNT(*)::BIGINT AS respostas, AVG({WIDE})::DOUBLE AS score,
       AVG({THREE_POINT})::DOUBLE AS media_nota,
       COUNT(*) FILTER (WHERE resposta IS NULL OR {TRIMMED} = '')::BIGINT AS sem_resposta
FROM f_avaliacao GROUP BY id_pesquisa
"""

ANSWER_STORE_BY_YEAR_UNIT_SQL = f"""
SELECT ano, sigla_lotacao, COUNT(*)::BIGINT AS respostas,
       COUNT(*) FILTER (WHERE resposta IS NULL OR {TRIMMED} = '')::BIGINT AS sem_resposta,
       COUNT({WIDE})::BIGINT AS pontuadas, COUNT({WIDE}) / COUNT(*) AS fracao_pontuada
FROM f_avaliacao GROUP BY ano, sigla_lotacao
"""

COURSE_VOLUME_TOP10_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_respostas DESC, curso ASC NULLS LAST) AS INTEGER) AS posicao,
       curso, total_respostas FROM (
  SELECT k.curso, COUNT(*)::BIGINT AS total_respostas
  FROM f_avaliacao f JOIN d_curso k ON f.cod_curso = k.cod_curso GROUP BY k.curso)
ORDER BY total_respostas DESC, curso ASC NULLS LAST LIMIT 10
"""

APPROX_DISTINCT_FORMS_BY_UNIT_SQL = """
SELECT sigla_lotacao, ano, COUNT(DISTINCT id_pesquisa)::BIGINT AS formularios, COUNT(*)::BIGINT AS respostas
FROM f_avaliacao GROUP BY sigla_lotacao, ano
"""

# Exact quartiles by rank ceil(q * n) among each course's sorted form scores.
APPROX_FORM_SCORE_QUANTILES_BY_COURSE_SQL = f"""
WITH s AS (SELECT id_pesquisa, AVG({WIDE}) AS s FROM f_avaliacao GROUP BY id_pesquisa HAVING COUNT({WIDE}) > 0),
c AS (SELECT DISTINCT id_pesquisa, cod_curso FROM f_avaliacao),
r AS (SELECT c.cod_curso, s.s, ROW_NUMBER() OVER (PARTITION BY c.cod_curso ORDER BY s.s) AS k,
             COUNT(*) OVER (PARTITION BY c.cod_curso) AS n FROM c JOIN s USING (id_pesquisa))
SELECT cod_curso, MAX(n)::BIGINT AS formularios,
       MAX(s) FILTER (WHERE k = GREATEST(CEIL(0.25 * n), 1)) AS q1,
       MAX(s) FILTER (WHERE k = GREATEST(CEIL(0.5 * n), 1)) AS mediana,
       MAX(s) FILTER (WHERE k = GREATEST(CEIL(0.75 * n), 1)) AS q3
FROM r GROUP BY cod_curso
"""

_SCORED = f"""SELECT a.id_pesquisa, a.cod_curso, a.cod_disciplina, c.grupo_pergunta AS eixo, {WIDE.replace('resposta', 'a.resposta')} AS s
FROM f_avaliacao a JOIN d_pergunta q ON a.id_pergunta = q.id_pergunta JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta"""

AXIS_CORRELATIONS_SQL = f"""
WITH f AS (SELECT id_pesquisa, eixo, AVG(s) AS m FROM ({_SCORED}) WHERE s IS NOT NULL AND eixo IS NOT NULL GROUP BY 1, 2)
SELECT a.eixo AS eixo_a, b.eixo AS eixo_b, COUNT(*)::BIGINT AS formularios,
       CASE WHEN MIN(a.m) < MAX(a.m) AND MIN(b.m) < MAX(b.m) THEN corr(a.m, b.m) END AS correlacao
FROM f a JOIN f b ON a.id_pesquisa = b.id_pesquisa AND a.eixo < b.eixo GROUP BY 1, 2
"""

TEACHER_DEPARTMENT_REPORT_SQL = f"""
WITH r AS (SELECT d.cod_prof, d.departamento, x.eixo, x.s FROM ({_SCORED}) x JOIN d_disciplina d ON x.cod_disciplina = d.cod_disciplina
           WHERE s IS NOT NULL AND cod_prof IS NOT NULL AND departamento IS NOT NULL AND eixo IS NOT NULL),
t AS (SELECT cod_prof, departamento, eixo, COUNT(*)::BIGINT AS respostas, AVG(s) AS media FROM r GROUP BY 1, 2, 3),
d AS (SELECT departamento, eixo, AVG(s) AS m, COUNT(DISTINCT cod_prof)::BIGINT AS n FROM r GROUP BY 1, 2)
SELECT t.cod_prof, t.departamento, t.eixo, t.respostas, t.media, d.m AS media_departamento, d.n AS professores,
       1 + (SELECT COUNT(*) FROM t o WHERE o.departamento = t.departamento AND o.eixo = t.eixo AND o.media > t.media) AS posicao
FROM t JOIN d ON t.departamento = d.departamento AND t.eixo = d.eixo
"""
