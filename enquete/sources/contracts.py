"""Column contracts of the stored survey tables and of uploaded workbooks.

Names are the upload contract; types are declared so that reads never infer.
"""

from __future__ import annotations

from pyspark.sql import types as T


class ContractError(ValueError):
    """A required table, sheet or column is missing."""


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()

# The nine columns of the answer table, in contract order.
ANSWER_COLUMNS = ("id_pesquisa", "id_pergunta", "resposta", "cod_disciplina", "cod_curso",
                  "tipo_pergunta", "pergunta", "sigla_lotacao", "ano")

ANSWER_SCHEMA = _schema(("id_pesquisa", _L), ("id_pergunta", _L), ("resposta", _S),
                        ("cod_disciplina", _L), ("cod_curso", _L), ("tipo_pergunta", _S),
                        ("pergunta", _S), ("sigla_lotacao", _S), ("ano", _I))

# Stored tables of the star schema and their declared schemas.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "f_avaliacao": ANSWER_SCHEMA,
    "d_curso": _schema(("cod_curso", _L), ("curso", _S), ("setor_curso", _S)),
    "d_disciplina": _schema(("cod_disciplina", _L), ("nome_disciplina", _S), ("cod_curso", _L),
                            ("departamento", _S), ("cod_prof", _L), ("modalidade", _S)),
    "d_pergunta": _schema(("id_pergunta", _L), ("ordem", _I), ("tipo_pergunta", _S),
                          ("pergunta", _S)),
    "d_tipo_pergunta": _schema(("tipo_pergunta", _S), ("grupo_pergunta", _S)),
    "d_unidade": _schema(("sigla_lotacao", _S), ("unidade_gestora", _S), ("lotacao", _S)),
}

# Dimensions whose row count does not grow with the answers (broadcast candidates,
# still behind a row-count check).
FIXED_DIMENSIONS = ("d_curso", "d_tipo_pergunta", "d_unidade")

# Raw rows of uploaded workbooks: origin columns, the nine contract columns, extras.
LANDING_SCHEMA = T.StructType(
    [T.StructField("arquivo", _S, True), T.StructField("aba", _S, True),
     T.StructField("linha", _L, True), T.StructField("carregado_em", T.TimestampType(), True)]
    + list(ANSWER_SCHEMA.fields)
    + [T.StructField("observacao", _S, True)])

# The answer sheet's exact name inside a workbook.
ANSWER_SHEET = "fAvaliacao"

# Sheets a workbook must carry, in contract order.
REQUIRED_SHEETS = ("dCurso", "dDisciplina", "dPergunta", "dTipoPergunta", "dUnidade", "fAvaliacao")

# Sheet name of each stored table in an uploaded workbook.
SHEET_OF_TABLE = {
    "d_curso": "dCurso", "d_disciplina": "dDisciplina", "d_pergunta": "dPergunta",
    "d_tipo_pergunta": "dTipoPergunta", "d_unidade": "dUnidade", "f_avaliacao": "fAvaliacao",
}



def landing_name(table: str) -> str:
    """The landing table that holds the uploaded rows of a stored table's sheet."""
    return "carga_" + table.split("_", 1)[1]


# Substrings (lower case) that mark a sheet as holding answer rows, for volume checks.
ANSWER_SHEET_MARKERS = ("avalia", "fato")
