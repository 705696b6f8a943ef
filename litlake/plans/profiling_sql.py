"""DuckDB SQL stating what the raw-table profiles return, used to check the
Spark plans. Raw tables are expected as views named after them."""

from __future__ import annotations

from litlake import schemas
from litlake.plans.profiling import CANDIDATE_KEYS, RAW_TABLES

PROFILE_INVENTORY_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t})::BIGINT AS linhas, {len(schemas.BRONZE[t].fields)} AS colunas, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicadas"
    for t in RAW_TABLES
) + ") ORDER BY linhas DESC, tabela"

PROFILE_DICTIONARY_SQL = """
SELECT id_tabela, nome_coluna, count(*)::BIGINT AS codigos,
       string_agg(chave || '=' || valor, '; ' ORDER BY chave, valor) AS pares
FROM dicionario GROUP BY id_tabela, nome_coluna ORDER BY id_tabela, nome_coluna"""

PROFILE_DOMAINS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS coluna, '{t}' AS tabela, CAST({c} AS VARCHAR) AS valor FROM {t} WHERE {c} IS NOT NULL"
    for c in ("rede", "ano") for t in RAW_TABLES[:-1] if c in schemas.BRONZE[t].fieldNames()
) + ") ORDER BY coluna, tabela, valor"

_DRIFT_SOURCES = [("metas_municipios", "id_municipio"), ("metas_uf", "sigla_uf"), ("metas_brasil", None)]
PROFILE_VINTAGE_DRIFT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, entidade, rede, ano_meta, count(DISTINCT valor)::BIGINT AS valores, "
    f"min(valor) AS minimo, max(valor) AS maximo FROM ("
    + " UNION ALL ".join(
        f"SELECT {e if e else 'CAST(NULL AS VARCHAR)'} AS entidade, rede, {y} AS ano_meta, meta_alfabetizacao_{y} AS valor FROM {t}"
        for y in schemas.TARGET_YEARS)
    + ") WHERE valor IS NOT NULL AND NOT isnan(valor) GROUP BY entidade, rede, ano_meta HAVING count(DISTINCT valor) > 1"
    for t, e in _DRIFT_SOURCES
) + ") ORDER BY tabela, entidade NULLS LAST, rede NULLS LAST, ano_meta"

_ANY = "coalesce(" + ", ".join(schemas.LEVELS) + ") IS NOT NULL"
PROFILE_PRESENCE_CROSSTAB_SQL = f"""
SELECT ano, count(*) FILTER (WHERE NOT ({_ANY}))::BIGINT AS sem_distribuicao,
       count(*) FILTER (WHERE {_ANY})::BIGINT AS com_distribuicao
FROM municipios GROUP BY ano ORDER BY ano NULLS LAST"""

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*)::BIGINT AS linhas, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulos, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS percentual "
    f"FROM {t}"
    for t in RAW_TABLES for c in schemas.BRONZE[t].fieldNames()
)

PROFILE_ABSENT_LABELS_SQL = """
SELECT count(*) FILTER (WHERE presenca = '0')::BIGINT AS ausentes,
       count(*) FILTER (WHERE presenca = '0' AND alfabetizado = '0')::BIGINT AS ausentes_nao_alfabetizados
FROM alunos"""

PROFILE_CANDIDATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{','.join(k)}' AS chave, (SELECT count(*) FROM {t})::BIGINT AS linhas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t}))::BIGINT AS distintas, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})))::BIGINT AS excedentes"
    for t, k in CANDIDATE_KEYS
)

KEY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT id_municipio AS k FROM municipios WHERE id_municipio IS NOT NULL),
     b AS (SELECT DISTINCT id_municipio AS k FROM metas_municipios WHERE id_municipio IS NOT NULL)
SELECT (SELECT count(*) FROM a)::BIGINT AS com_resultado, (SELECT count(*) FROM b)::BIGINT AS com_meta,
       (SELECT count(*) FROM a WHERE k NOT IN (SELECT k FROM b))::BIGINT AS so_resultado,
       (SELECT count(*) FROM b WHERE k NOT IN (SELECT k FROM a))::BIGINT AS so_meta,
       (5570 - (SELECT count(*) FROM (SELECT k FROM a UNION SELECT k FROM b)))::BIGINT AS nenhum"""

KEY_DIFFERENCE_SQL = """
SELECT DISTINCT sigla_uf FROM metas_uf
WHERE sigla_uf IS NOT NULL AND sigla_uf NOT IN (SELECT sigla_uf FROM alfabetizacao WHERE sigla_uf IS NOT NULL)
ORDER BY sigla_uf"""
