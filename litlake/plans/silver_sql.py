"""DuckDB SQL stating what the Silver tables contain, used to check the
Spark builders. The raw tables are expected as views named after them.

The code tables are rendered from ``litlake.functions.codes`` so both sides
share one statement of the published codes. Rounding goes through the
value's decimal text, which is how Spark rounds a double.
"""

from __future__ import annotations

from litlake import schemas
from litlake.functions import codes

LEVELS = schemas.LEVELS
YEARS = schemas.TARGET_YEARS


def nn(expr: str) -> str:
    """NaN to NULL."""
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def r1(expr: str) -> str:
    """Round to one decimal, halves away from zero on the shortest text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 1) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE 100.0::DOUBLE * ({num}) / ({den}) END)"


def _values(rows) -> str:
    def lit(v):
        return "'" + str(v).replace("'", "''") + "'"
    return ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)


def _int_part(expr: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN {d} IS NULL OR isnan({d}) OR abs({d}) >= 2147483648 THEN NULL ELSE CAST(trunc({d}) AS INTEGER) END)"


_CODE_CTES = f"""
net_names(code, name) AS (VALUES {_values(codes.NETWORK_NAMES.items())}),
net_codes(name, code) AS (VALUES {_values(codes.NETWORK_CODES_BY_NAME.items())}),
states(code, uf, regiao) AS (VALUES {_values((c, uf, reg) for c, (uf, reg) in codes.STATES_BY_CODE.items())})"""

_LEVEL_COLS = ", ".join(f"{nn('m.' + c)} AS {c}" for c in LEVELS)
_ANY_LEVEL = "(coalesce(" + ", ".join(nn(f"m.{c}") for c in LEVELS) + ") IS NOT NULL)"

def _fim(results: str) -> str:
    return f"""
fim AS (
  SELECT TRY_CAST(m.ano AS INTEGER) AS ano, m.id_municipio, substr(m.id_municipio, 1, 2) AS codigo_uf,
         s.uf AS sigla_uf, s.regiao, m.serie, CAST(m.rede AS VARCHAR) AS rede_codigo, n.name AS rede_nome,
         {nn('m.taxa_alfabetizacao')} AS taxa_alfabetizacao, {nn('m.media_portugues')} AS media_portugues,
         {_ANY_LEVEL} AS tem_distribuicao_nivel, {_LEVEL_COLS}
  FROM {results} m
  LEFT JOIN states s ON s.code = substr(m.id_municipio, 1, 2)
  LEFT JOIN net_names n ON n.code = CAST(m.rede AS VARCHAR)
)"""


_FIU = f"""
fiu AS (
  SELECT TRY_CAST(m.ano AS INTEGER) AS ano, m.sigla_uf, s.regiao, m.serie, CAST(m.rede AS VARCHAR) AS rede_codigo,
         n.name AS rede_nome, {nn('m.taxa_alfabetizacao')} AS taxa_alfabetizacao,
         {nn('m.media_portugues')} AS media_portugues, {_ANY_LEVEL} AS tem_distribuicao_nivel, {_LEVEL_COLS}
  FROM alfabetizacao m
  LEFT JOIN states s ON s.uf = m.sigla_uf
  LEFT JOIN net_names n ON n.code = CAST(m.rede AS VARCHAR)
)"""

_SCORE = nn("a.proficiencia")
_FA = f"""
fa AS (
  SELECT TRY_CAST(a.ano AS INTEGER) AS ano, a.id_aluno, a.id_municipio, a.id_escola,
         substr(a.id_municipio, 1, 2) AS codigo_uf, s.uf AS sigla_uf, s.regiao, a.serie, a.caderno,
         CAST(a.rede AS VARCHAR) AS rede_codigo, n.name AS rede_nome,
         (a.presenca = '1') AS presente, (a.preenchimento_caderno = '1') AS prova_preenchida,
         ((a.presenca = '1') AND (a.preenchimento_caderno = '1')) AS aluno_valido,
         (a.alfabetizado = '1') AS alfabetizado, {_SCORE} AS proficiencia, {_SCORE} - 743 AS distancia_corte,
         CASE WHEN {_SCORE} IS NULL THEN 'nao_avaliado'
              WHEN {_SCORE} - 743 < -50 THEN 'muito_abaixo'
              WHEN {_SCORE} - 743 < 0 THEN 'proximo_abaixo'
              WHEN {_SCORE} - 743 < 50 THEN 'proximo_acima'
              ELSE 'muito_acima' END AS faixa_proximidade,
         {nn('a.peso_aluno')} AS peso_aluno
  FROM alunos a
  LEFT JOIN states s ON s.code = substr(a.id_municipio, 1, 2)
  LEFT JOIN net_names n ON n.code = CAST(a.rede AS VARCHAR)
)"""


def _history_branch(table: str, level: str, year: int) -> str:
    mid = "w.id_municipio" if level == "municipio" else "CAST(NULL AS VARCHAR)"
    uf = "w.sigla_uf" if level == "uf" else "CAST(NULL AS VARCHAR)"
    nivel = _int_part("w.nivel_alfabetizacao") if level == "municipio" else "CAST(NULL AS INTEGER)"
    return f"""
  SELECT '{level}' AS nivel_territorial, TRY_CAST(w.ano AS INTEGER) AS safra, {year} AS ano_meta,
         {mid} AS id_municipio, {uf} AS sigla_uf, c.code AS rede_codigo, n.name AS rede_nome,
         {nn(f'w.meta_alfabetizacao_{year}')} AS meta_alfabetizacao, {nn('w.taxa_alfabetizacao')} AS taxa_alfabetizacao,
         {nn('w.percentual_participacao')} AS percentual_participacao, {nivel} AS nivel_alfabetizacao
  FROM {table} w LEFT JOIN net_codes c ON c.name = w.rede LEFT JOIN net_names n ON n.code = c.code"""


def _th(targets: str) -> str:
    return "\nth AS (" + "\n  UNION ALL".join(
        _history_branch(t, lvl, y)
        for t, lvl in ((targets, "municipio"), ("metas_uf", "uf"), ("metas_brasil", "brasil"))
        for y in YEARS
    ) + "\n)"

_FT = """
ft AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nivel_territorial, id_municipio, sigla_uf, rede_codigo, ano_meta
      ORDER BY safra DESC NULLS LAST, meta_alfabetizacao DESC NULLS LAST, taxa_alfabetizacao DESC NULLS LAST,
               percentual_participacao DESC NULLS LAST, nivel_alfabetizacao DESC NULLS LAST) AS rn
    FROM th) WHERE rn = 1
)"""

_TVR = """
ftm AS (SELECT * FROM ft WHERE nivel_territorial = 'municipio' AND rede_codigo = '3'),
tvr AS (
  SELECT r.ano, r.id_municipio, r.codigo_uf, r.sigla_uf, r.regiao, r.rede_codigo, r.rede_nome,
         r.taxa_alfabetizacao, r.media_portugues, t.meta_alfabetizacao, t.nivel_alfabetizacao,
         r.taxa_alfabetizacao - t.meta_alfabetizacao AS distancia_meta,
         (r.taxa_alfabetizacao - t.meta_alfabetizacao) >= 0 AS atingiu_meta,
         CASE WHEN r.ano < 2024 THEN 'ano_base'
              WHEN t.meta_alfabetizacao IS NOT NULL THEN 'comparavel'
              WHEN h.id_municipio IS NOT NULL THEN 'meta_nao_publicada'
              ELSE 'municipio_sem_meta' END AS situacao_meta
  FROM fim r
  LEFT JOIN ftm t ON t.id_municipio = r.id_municipio AND t.ano_meta = r.ano
  LEFT JOIN (SELECT DISTINCT id_municipio FROM ftm) h ON h.id_municipio = r.id_municipio
  WHERE r.rede_codigo = '3'
),
qr AS (
  SELECT *, CASE situacao_meta WHEN 'meta_nao_publicada' THEN 'municipio consta na tabela, meta do ano e nula'
                               ELSE 'municipio ausente da tabela de metas' END AS motivo_quarentena,
         'meta_vs_resultado' AS origem
  FROM tvr WHERE situacao_meta IN ('meta_nao_publicada', 'municipio_sem_meta')
)"""

def _dim(results: str) -> str:
    return f"""
dim AS (
  SELECT d.id_municipio, substr(d.id_municipio, 1, 2) AS codigo_uf, s.uf AS sigla_uf, s.regiao,
         CAST(NULL AS VARCHAR) AS nome_municipio
  FROM (SELECT DISTINCT id_municipio FROM {results}) d LEFT JOIN states s ON s.code = substr(d.id_municipio, 1, 2)
)"""


def silver_ctes(results: str = "municipios", targets: str = "metas_municipios") -> str:
    """Every Silver table as a common table expression, over the named
    municipal results and municipal targets (the other raw tables by their
    own names). Starts with WITH."""
    return "WITH" + ",".join([_CODE_CTES, _fim(results), _FIU, _FA, _th(targets), _FT, _TVR, _dim(results)]) + "\n"


SILVER_CTES = silver_ctes()

DIM_TERRITORY_SQL = SILVER_CTES + "SELECT * FROM dim ORDER BY id_municipio"
FACT_INDICATOR_MUNICIPALITY_SQL = SILVER_CTES + "SELECT * FROM fim"
FACT_INDICATOR_STATE_SQL = SILVER_CTES + "SELECT * FROM fiu"
FACT_STUDENT_SQL = SILVER_CTES + "SELECT * FROM fa"
TARGET_HISTORY_SQL = SILVER_CTES + "SELECT * FROM th"
FACT_TARGET_SQL = SILVER_CTES + "SELECT * FROM ft"
TARGET_VS_RESULT_SQL = SILVER_CTES + "SELECT * FROM tvr"
QUARANTINE_ROWS_SQL = SILVER_CTES + "SELECT * FROM qr"
