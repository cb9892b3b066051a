"""Data-quality audit jobs over the stored answers and the upload landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.functions.text import WHITE_SPACE_CLASS
from enquete.functions.vocab import KNOWN_ANSWERS
from enquete.operators import audit
from enquete.plans.sql_terms import (
    NARROW, NEGATIVE, NEUTRAL_CLASS, POSITIVE, THREE_POINT, TRIMMED, WIDE, in_list,
)
from enquete.sources import load_star
from enquete.sources.landing import landing_path, read_landing, readable_volume

ORPHAN_TABLES = ("f_avaliacao", "d_curso", "d_disciplina", "d_pergunta")


def answer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct answer text with its score or class on each answer scale."""
    return audit.answer_scales(load_star(spark, root, ("f_avaliacao",)).fact)


def answer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and audit status of each raw answer text."""
    return audit.answer_audit(load_star(spark, root, ("f_avaliacao",)).fact)


def vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether any answer text escapes the audit scale, with texts and answers affected."""
    return audit.vocabulary_coverage(answer_audit(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Answers per foreign key whose code is missing from its dimension."""
    return audit.orphan_counts(load_star(spark, root, ORPHAN_TABLES))


def orphan_samples(spark: SparkSession, root: str) -> DataFrame:
    """Up to three smallest orphan codes per foreign key."""
    return audit.orphan_samples(load_star(spark, root, ORPHAN_TABLES))


def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Answer-sheet rows of uploads versus stored answers, with a verdict."""
    fact = load_star(spark, root, ("f_avaliacao",)).fact
    return audit.volume_reconciliation(read_landing(spark, landing_path(root)), fact)


def unreadable_upload_report(spark: SparkSession, landing: str) -> DataFrame:
    """Every upload file under the folder ``landing``: whether it can be read, and its answer-sheet rows.

    Goes on past damaged files and names each one; their row count is null.
    """
    return readable_volume(spark, landing, audit.is_answer_sheet())


def data_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whole audit run: volume, orphans per relation and answer-text domain."""
    return audit.data_quality_audit(load_star(spark, root, ORPHAN_TABLES), read_landing(spark, landing_path(root)))


def dimension_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys on several rows and the answers each one multiplies."""
    return audit.dimension_key_repeats(load_star(spark, root))


def unmapped_answer_variants(spark: SparkSession, root: str) -> DataFrame:
    """Unrecognised answers that equal a known answer up to case, spaces and accents."""
    return audit.unmapped_answer_variants(load_star(spark, root, ("f_avaliacao",)))


def survey_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Survey-type spellings and the dashboard tab each one falls under."""
    return audit.survey_type_audit(load_star(spark, root, ("f_avaliacao",)).fact)


# ---------------------------------------------------------------- reference SQL

ANSWER_SCORES_SQL = f"""
SELECT resposta, {WIDE}::INTEGER AS score_amplo, {NARROW}::INTEGER AS score_restrito, {THREE_POINT} AS nota,
       CASE WHEN {POSITIVE} THEN 'positivo' WHEN {NEUTRAL_CLASS} THEN 'neutro'
            WHEN {NEGATIVE} THEN 'negativo' END AS classe,
       CASE WHEN resposta ILIKE '%concordo totalmente%' THEN 5
            WHEN resposta ILIKE '%concordo%' AND resposta NOT ILIKE '%totalmente%' THEN 4
            WHEN resposta ILIKE '%neutro%' THEN 3
            WHEN resposta ILIKE '%discordo%' AND resposta NOT ILIKE '%totalmente%' THEN 2
            WHEN resposta ILIKE '%discordo totalmente%' THEN 1 END AS nivel_auditoria
FROM (SELECT DISTINCT resposta FROM f_avaliacao WHERE resposta IS NOT NULL)
"""

_STATUS = """CASE
  WHEN resposta ILIKE '%concordo totalmente%' THEN 'Capturado (5)'
  WHEN resposta ILIKE '%concordo%' AND resposta NOT ILIKE '%totalmente%' THEN 'Capturado (4)'
  WHEN resposta ILIKE '%neutro%' THEN 'Capturado (3)'
  WHEN resposta ILIKE '%discordo%' AND resposta NOT ILIKE '%totalmente%' THEN 'Capturado (2)'
  WHEN resposta ILIKE '%discordo totalmente%' THEN 'Capturado (1)'
  ELSE '⚠️ NÃO CAPTURADO (NULL)' END"""

ANSWER_AUDIT_SQL = f"""
SELECT resposta, COUNT(*)::BIGINT AS qtd, {_STATUS} AS status_validacao
FROM f_avaliacao WHERE resposta IS NOT NULL GROUP BY resposta
"""

VOCABULARY_COVERAGE_SQL = f"""
SELECT COUNT(*) FILTER (WHERE status_validacao LIKE '%NÃO CAPTURADO%')::BIGINT AS textos_nao_capturados,
       COALESCE(SUM(qtd) FILTER (WHERE status_validacao LIKE '%NÃO CAPTURADO%'), 0)::BIGINT
         AS respostas_nao_capturadas,
       COUNT(*) FILTER (WHERE status_validacao LIKE '%NÃO CAPTURADO%') = 0 AS tudo_mapeado
FROM ({ANSWER_AUDIT_SQL})
"""


def _orphans(entity: str, col: str, dim: str, key: str) -> str:
    return f"""SELECT '{entity}' AS entidade, '{col}' AS coluna, COUNT(*)::BIGINT AS orfaos
FROM f_avaliacao f WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})"""


_ORPHANS = "\nUNION ALL\n".join(_orphans(*r) for r in audit.RELATIONS)

ORPHAN_COUNTS_SQL = f"SELECT entidade, coluna, orfaos, orfaos = 0 AS integro FROM ({_ORPHANS})"

ORPHAN_SAMPLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{e}' AS entidade,
  CAST(ROW_NUMBER() OVER (ORDER BY codigo) AS INTEGER) AS ordem, codigo FROM (
  SELECT DISTINCT f.{c} AS codigo FROM f_avaliacao f WHERE f.{c} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c}))) WHERE ordem <= 3"""
    for e, c, d, k in audit.RELATIONS)

_FONTE = ("(SELECT COUNT(*) FROM carga_avaliacao "
          "WHERE lower(aba) LIKE '%avalia%' OR lower(aba) LIKE '%fato%')")

VOLUME_RECONCILIATION_SQL = f"""
SELECT fonte::BIGINT AS linhas_fonte, banco::BIGINT AS linhas_banco, (fonte - banco)::BIGINT AS diferenca,
       CASE WHEN fonte = banco THEN 'ok' WHEN fonte > banco THEN 'perda' ELSE 'duplicacao' END AS veredito
FROM (SELECT {_FONTE} AS fonte, (SELECT COUNT(*) FROM f_avaliacao) AS banco)
"""

DATA_QUALITY_AUDIT_SQL = f"""
SELECT 'volume' AS verificacao, 'fonte' AS item, {_FONTE}::BIGINT AS valor
UNION ALL SELECT 'volume', 'banco', (SELECT COUNT(*) FROM f_avaliacao)::BIGINT
UNION ALL SELECT 'volume', 'diferenca', ({_FONTE} - (SELECT COUNT(*) FROM f_avaliacao))::BIGINT
UNION ALL SELECT 'orfaos', entidade, orfaos FROM ({_ORPHANS})
UNION ALL SELECT 'dominio', 'nao_capturados', textos_nao_capturados FROM ({VOCABULARY_COVERAGE_SQL})
"""


def _repeats(table: str, key: str, answer_col: str | None) -> str:
    answers = (f"(SELECT COUNT(*) FROM f_avaliacao f WHERE f.{answer_col} = r.{key})"
               if answer_col else "0")
    return f"""SELECT '{table}' AS tabela, CAST(r.{key} AS VARCHAR) AS chave, r.linhas::BIGINT AS linhas,
  {answers}::BIGINT AS respostas
FROM (SELECT {key}, COUNT(*) AS linhas FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}
      HAVING COUNT(*) >= 2) r"""


DIMENSION_KEY_REPEATS_SQL = "\nUNION ALL\n".join([
    _repeats("d_curso", "cod_curso", "cod_curso"),
    _repeats("d_disciplina", "cod_disciplina", "cod_disciplina"),
    _repeats("d_pergunta", "id_pergunta", "id_pergunta"),
    _repeats("d_tipo_pergunta", "tipo_pergunta", None),
    _repeats("d_unidade", "sigla_lotacao", "sigla_lotacao"),
])

SURVEY_TYPE_AUDIT_SQL = """
SELECT tipo_pergunta, COUNT(*)::BIGINT AS respostas,
       contains(tipo_pergunta, 'Institucional') AS institucional, contains(tipo_pergunta, 'Cursos') AS cursos,
       contains(tipo_pergunta, 'Disciplinas') AS disciplinas,
       NOT (contains(tipo_pergunta, 'Institucional') OR contains(tipo_pergunta, 'Cursos')
            OR contains(tipo_pergunta, 'Disciplinas')) AS orfao
FROM f_avaliacao GROUP BY tipo_pergunta
"""

_FORMA = ("trim(regexp_replace(lower(strip_accents({c})), '"
          + WHITE_SPACE_CLASS.replace("{", "{{").replace("}", "}}") + "+', ' ', 'g'))")
_KNOWN = "SELECT unnest([" + ", ".join("'" + a + "'" for a in KNOWN_ANSWERS) + "]) AS sugestao"

UNMAPPED_ANSWER_VARIANTS_SQL = f"""
WITH k AS (SELECT sugestao, {_FORMA.format(c='sugestao')} AS forma FROM ({_KNOWN})),
ku AS (SELECT forma, MIN(sugestao) AS sugestao FROM k GROUP BY forma HAVING COUNT(*) = 1),
r AS (SELECT resposta, COUNT(*)::BIGINT AS qtd FROM f_avaliacao
      WHERE resposta IS NOT NULL AND {TRIMMED} NOT IN {in_list(KNOWN_ANSWERS)} GROUP BY resposta)
SELECT r.resposta, ku.sugestao, r.qtd FROM r JOIN ku ON {_FORMA.format(c='r.resposta')} = ku.forma
"""
