"""Jobs that change the stored tables as a whole: complete workbooks, dimensions, repairs.

Each writes a new version of its tables to a store (see ``sources.versions``), by default
a new one under the shared folder, and leaves the dataset it reads as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.operators import selections, workbooks
from enquete.operators.ingest import new_rows
from enquete.operators.ordering import fixed
from enquete.plans import batch
from enquete.sources import STAR_SCHEMAS
from enquete.sources.contracts import ANSWER_COLUMNS, SHEET_OF_TABLE, landing_name
from enquete.sources.landing import read_landing
from enquete.sources.shared import fresh_path
from enquete.sources.star import Star, bounded_broadcast, read_table, table_path
from enquete.sources.versions import has_table, publish, read_change, read_current, read_version

# Stored tables in the order of a workbook's sheets, with the report's count column.
COUNTED = {"d_curso": "cursos", "d_disciplina": "disciplinas", "d_pergunta": "perguntas",
           "d_tipo_pergunta": "tipos", "d_unidade": "unidades", "f_avaliacao": "avaliacoes"}
DIMENSIONS = tuple(t for t in COUNTED if t != "f_avaliacao")


def _sheets(spark: SparkSession, root: str, tables) -> dict[str, DataFrame]:
    sheets = {t: read_landing(spark, table_path(root, landing_name(t))) for t in tables}
    workbooks.require_columns(sheets)
    return sheets


def ingest_workbooks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add complete workbooks to all six tables of ``store`` in one step; rows added per workbook and table.

    Fails naming missing columns before anything is written. Workbooks that lack a sheet
    are refused whole and reported with the sheets they lack. The added rows keep the name
    of their workbook beside the table's columns.
    """
    store = store or fresh_path(spark, "store")
    sheets = _sheets(spark, root, COUNTED)
    checked = fixed(workbooks.check_workbooks(sheets))
    version = publish(spark, store, workbooks.accepted_rows(sheets, checked))
    # Counted in the stored rows, of which only the workbook's name is read.
    added = reduce(DataFrame.unionByName, [
        read_change(spark, store, t, version).groupBy("arquivo").agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(t))
        for t in COUNTED])
    counts = added.groupBy("arquivo").agg(*[F.sum(F.when(F.col("t") == t, F.col("n"))).alias(c) for t, c in COUNTED.items()])
    report = checked.join(counts, "arquivo", "left").fillna(0, subset=list(COUNTED.values()))
    return report.withColumn("total", reduce(lambda a, b: a + b, map(F.col, COUNTED.values())))


def merge_dimension_sheets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the rows of every uploaded key in the five dimensions; what became of each key.

    All five tables change in one step. A table that ``store`` doesn't have yet is taken
    from ``root``.
    """
    store = store or fresh_path(spark, "store")
    uploaded = {t: fixed(workbooks.newest_rows(rows, t)) for t, rows in _sheets(spark, root, DIMENSIONS).items()}
    stored = {t: read_current(spark, store, t, root) for t in DIMENSIONS}
    publish(spark, store, {t: workbooks.merge_rows(stored[t], uploaded[t]) for t in DIMENSIONS}, replace=True)
    return reduce(DataFrame.unionByName, [workbooks.merge_report(stored[t], uploaded[t], t) for t in DIMENSIONS])


def dimension_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """When each key of the five dimensions changed over the uploads, one row per version.

    Every version's rows are published with their period as ``<table>_historico``, so that
    the dimensions of a past date can be read back.
    """
    store = store or fresh_path(spark, "store")
    sheets = _sheets(spark, root, DIMENSIONS)
    found = {t: workbooks.dimension_versions(read_table(spark, root, t), rows, t) for t, rows in sheets.items()}
    publish(spark, store, {f"{t}_historico": rows for t, (_, rows) in found.items()}, replace=True)
    return reduce(DataFrame.unionByName, [
        versions.select(F.lit(t).alias("tabela"), F.col(versions.columns[0]).cast("string").alias("chave"),
                        "versao", "desde", "ate", "linhas") for t, (versions, _) in found.items()])


def refresh_from_uploads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring answers and dimensions up to date from complete workbooks; axis scores of every unit after that.

    Fails naming missing columns before anything is written. Workbooks that lack a sheet are
    refused whole and listed with the sheets they lack in the store's ``workbooks_recusados``.
    Answers that are stored already aren't added again, so a second run changes nothing. All
    tables change in one step; the first run copies those that ``store`` doesn't have yet from
    ``root``.
    """
    store = store or fresh_path(spark, "store")
    sheets = _sheets(spark, root, COUNTED)
    checked = fixed(workbooks.check_workbooks(sheets))
    complete = bounded_broadcast(checked.where("aceito").select("arquivo"))
    accepted = {t: rows.join(complete, "arquivo", "left_semi") for t, rows in sheets.items()}

    stored = read_current(spark, store, "f_avaliacao", root)
    added = new_rows(accepted["f_avaliacao"], stored)
    changed = {t: workbooks.merge_rows(read_current(spark, store, t, root), fixed(workbooks.newest_rows(accepted[t], t)))
               for t in DIMENSIONS}
    changed["workbooks_recusados"] = checked.where("not aceito").select("arquivo", "faltando")
    replaced = list(changed)
    if has_table(spark, store, "f_avaliacao"):
        changed["f_avaliacao"] = added
    else:
        changed["f_avaliacao"] = stored.unionByName(added)
        replaced.append("f_avaliacao")
    publish(spark, store, changed, replace=replaced)
    return selections.axis_units(Star(spark, {t: read_version(spark, store, t) for t in ("f_avaliacao", "d_pergunta", "d_tipo_pergunta")}))


def repair_answer_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the answer table without rows stored more than once; what was removed per survey year.

    The answers come from ``store`` or, if it has none yet, from ``root``. Readers see the
    old table until the new one is complete.
    """
    store = store or fresh_path(spark, "store")
    kept, report = workbooks.repair_answers(read_current(spark, store, "f_avaliacao", root))
    publish(spark, store, {"f_avaliacao": kept}, replace=True)
    return report


# ---------------------------------------------------------------- reference SQL

def _sheet_sql(table: str) -> str:
    """Distinct rows per workbook of a table's sheet that aren't blank."""
    names = STAR_SCHEMAS[table].fieldNames()
    return (f"SELECT DISTINCT arquivo, {', '.join(names)} FROM {landing_name(table)} "
            f"WHERE aba = '{SHEET_OF_TABLE[table]}' AND ({' OR '.join(f'{c} IS NOT NULL' for c in names)})")


_ALL_SHEETS = " UNION ALL ".join(
    f"SELECT arquivo, aba = '{SHEET_OF_TABLE[t]}' AS ok, '{SHEET_OF_TABLE[t]}' AS s FROM {landing_name(t)}" for t in COUNTED)
_ADDED = " UNION ALL ".join(f"SELECT arquivo, '{c}' AS c, COUNT(*) AS n FROM ({_sheet_sql(t)}) GROUP BY arquivo"
                            for t, c in COUNTED.items())

INGEST_WORKBOOKS_SQL = f"""
WITH w AS (SELECT arquivo, COALESCE(list(DISTINCT s) FILTER (WHERE ok), []) AS has FROM ({_ALL_SHEETS}) GROUP BY arquivo),
c AS (SELECT *, list_filter([{', '.join(f"'{SHEET_OF_TABLE[t]}'" for t in COUNTED)}], lambda x: NOT list_contains(has, x)) AS faltando FROM w),
a AS ({_ADDED})
SELECT c.arquivo, len(faltando) = 0 AS aceito, faltando,
       {', '.join(f"COALESCE(SUM(n) FILTER (WHERE a.c = '{c}'), 0)::BIGINT AS {c}" for c in COUNTED.values())},
       COALESCE(SUM(n), 0)::BIGINT AS total
FROM c LEFT JOIN a ON a.arquivo = c.arquivo AND len(faltando) = 0 GROUP BY c.arquivo, faltando
"""


def _merge_sql(table: str) -> str:
    names = STAR_SCHEMAS[table].fieldNames()
    key, columns = names[0], ", ".join(names)
    rows = f"SELECT * FROM {landing_name(table)} WHERE aba = '{SHEET_OF_TABLE[table]}' AND {key} IS NOT NULL"
    newest = (f"SELECT DISTINCT {', '.join('r.' + c for c in names)} FROM ({rows}) r JOIN (SELECT {key} AS k, "
              f"arg_max(arquivo, (carregado_em, arquivo)) AS a FROM ({rows}) GROUP BY {key}) m ON r.{key} = m.k AND r.arquivo = m.a")
    per_key = lambda source: f"SELECT {key} AS k, COUNT(*) AS n, list_sort(list(DISTINCT ({columns})::VARCHAR)) AS l FROM ({source}) GROUP BY {key}"
    return f"""SELECT '{table}' AS tabela, COALESCE(o.k, u.k)::VARCHAR AS chave, COALESCE(u.n, o.n)::BIGINT AS linhas,
      CASE WHEN u.k IS NULL THEN 'mantida' WHEN o.k IS NULL THEN 'nova' WHEN u.l = o.l THEN 'igual' ELSE 'alterada' END AS origem
      FROM ({per_key(f'SELECT * FROM {table}')}) o FULL JOIN ({per_key(newest)}) u ON o.k = u.k"""


MERGE_DIMENSION_SHEETS_SQL = " UNION ALL ".join(map(_merge_sql, DIMENSIONS))

REPAIR_ANSWER_STORE_SQL = f"""
WITH g AS (SELECT {', '.join(ANSWER_COLUMNS)}, COUNT(*) AS n FROM f_avaliacao GROUP BY ALL)
SELECT ano, SUM(n)::BIGINT AS linhas_antes, SUM(n - 1)::BIGINT AS linhas_removidas, COUNT(*)::BIGINT AS linhas_depois,
       COUNT(DISTINCT id_pesquisa) FILTER (WHERE n > 1)::BIGINT AS formularios_afetados
FROM g GROUP BY ano
"""


def _history_sql(table: str) -> str:
    names = STAR_SCHEMAS[table].fieldNames()
    key, content = names[0], f"list_sort(list(DISTINCT ({', '.join(names)})::VARCHAR)) AS l"
    return f"""SELECT '{table}' AS tabela, k::VARCHAR AS chave, (row_number() OVER w)::INTEGER AS versao, t AS desde,
      lead(t) OVER w AS ate, len(l)::BIGINT AS linhas
      FROM (SELECT *, lag(l) OVER (PARTITION BY k ORDER BY a IS NOT NULL, t, a) AS p FROM (
        SELECT {key} AS k, NULL AS a, NULL AS t, {content} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} UNION ALL
        SELECT {key}, arquivo, MAX(carregado_em), {content} FROM {landing_name(table)}
        WHERE aba = '{SHEET_OF_TABLE[table]}' AND {key} IS NOT NULL GROUP BY {key}, arquivo))
      WHERE l IS DISTINCT FROM p WINDOW w AS (PARTITION BY k ORDER BY a IS NOT NULL, t, a)"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join(map(_history_sql, DIMENSIONS))


def _refreshed_sql(table: str) -> str:
    """A dimension after the rows that complete workbooks brought last took the place of stored ones."""
    names = STAR_SCHEMAS[table].fieldNames()
    key = names[0]
    rows = f"SELECT * FROM {landing_name(table)} SEMI JOIN complete USING (arquivo) WHERE aba = '{SHEET_OF_TABLE[table]}' AND {key} IS NOT NULL"
    return f"""SELECT {', '.join(names)} FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM ({rows})) UNION ALL
      SELECT DISTINCT {', '.join('r.' + c for c in names)} FROM ({rows}) r JOIN (SELECT {key} AS k,
      arg_max(arquivo, (carregado_em, arquivo)) AS a FROM ({rows}) GROUP BY {key}) m ON r.{key} = m.k AND r.arquivo = m.a"""


_NINE = ", ".join(ANSWER_COLUMNS)
REFRESH_FROM_UPLOADS_SQL = f"""
WITH complete AS (SELECT arquivo FROM ({_ALL_SHEETS}) WHERE ok GROUP BY arquivo HAVING COUNT(DISTINCT s) = {len(COUNTED)}),
sent AS (SELECT {_NINE} FROM carga_avaliacao SEMI JOIN complete USING (arquivo)
         WHERE aba = 'fAvaliacao' AND ({' OR '.join(f'{c} IS NOT NULL' for c in ANSWER_COLUMNS)})),
new_answers AS (SELECT {_NINE} FROM f_avaliacao UNION ALL (SELECT * FROM sent EXCEPT SELECT {_NINE} FROM f_avaliacao)),
new_questions AS ({_refreshed_sql('d_pergunta')}),
new_categories AS ({_refreshed_sql('d_tipo_pergunta')}),
scores AS ({batch.BATCH_AXIS_UNITS_SQL.replace('FROM f_avaliacao', 'FROM new_answers').replace('JOIN d_pergunta', 'JOIN new_questions').replace('JOIN d_tipo_pergunta', 'JOIN new_categories')})
SELECT * FROM scores
"""
