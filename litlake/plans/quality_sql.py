"""DuckDB SQL stating the quality rules' and Bronze expectations' results,
used to check the Spark plans. Raw tables are expected as views named after
them."""

from __future__ import annotations

from litlake.plans.silver_sql import SILVER_CTES

RULE_REFERENTIAL_SQL = SILVER_CTES + """
SELECT 'Q1' AS id, 'bloqueante' AS severidade, observado, observado = 0 AS aprovado
FROM (SELECT count(*)::BIGINT AS observado FROM tvr
      WHERE id_municipio IS NULL OR id_municipio NOT IN (SELECT id_municipio FROM dim WHERE id_municipio IS NOT NULL))"""

RULE_ID_FORMAT_SQL = SILVER_CTES + """
SELECT 'Q2' AS id, 'bloqueante' AS severidade, 'string' AS tipo, observado, observado = 0 AS aprovado
FROM (SELECT count(*) FILTER (WHERE length(id_municipio) <> 7)::BIGINT AS observado FROM fim)"""

RULE_UNIQUE_KEY_SQL = SILVER_CTES + """
SELECT 'Q3' AS id, 'bloqueante' AS severidade, observado, observado = 0 AS aprovado
FROM (SELECT count(*)::BIGINT AS observado FROM (
        SELECT ano, id_municipio, rede_codigo FROM fim GROUP BY ano, id_municipio, rede_codigo HAVING count(*) > 1))"""

RULE_HIERARCHY_SQL = SILVER_CTES + """
SELECT 'Q4' AS id, 'bloqueante' AS severidade, observado, observado = 0 AS aprovado
FROM (SELECT count(*) FILTER (WHERE sigla_uf IS NULL OR regiao IS NULL)::BIGINT AS observado FROM dim)"""

RULE_CUTOFF_SQL = """
SELECT 'Q5' AS id, 'bloqueante' AS severidade, observado, testados, observado = 0 AS aprovado
FROM (SELECT count(*) FILTER (WHERE proficiencia IS NOT NULL AND
               ((proficiencia >= 743 AND alfabetizado = '0') OR (proficiencia < 743 AND alfabetizado = '1')))::BIGINT
               AS observado,
             count(proficiencia)::BIGINT AS testados
      FROM alunos)"""

RULE_COVERAGE_SQL = SILVER_CTES + """
SELECT 'Q6' AS id, 'alerta' AS severidade, municipios, anos, municipios = 5550 AND anos = 2 AS aprovado
FROM (SELECT count(DISTINCT id_municipio)::BIGINT AS municipios, count(DISTINCT ano)::BIGINT AS anos FROM fim)"""

RULE_STRUCTURAL_NULLS_SQL = SILVER_CTES + """
SELECT 'Q7' AS id, 'alerta' AS severidade, observado, observado = 0 AS aprovado
FROM (SELECT count(*) FILTER (WHERE ano IS NOT NULL AND tem_distribuicao_nivel <> (ano = 2024))::BIGINT AS observado
      FROM fim)"""

RULE_VOLUME_SQL = SILVER_CTES + """
SELECT 'Q8' AS id, 'bloqueante' AS severidade, b AS bronze, s AS silver, b = s AS aprovado
FROM (SELECT (SELECT count(*) FROM municipios)::BIGINT AS b, (SELECT count(*) FROM fim)::BIGINT AS s)"""

SILVER_QUALITY_GATE_SQL = (
    "SELECT id, severidade, aprovado, severidade = 'bloqueante' AND NOT aprovado AS bloqueia FROM ("
    + " UNION ALL ".join(
        f"SELECT id, severidade, aprovado FROM ({q})"
        for q in ["{Q1}", "{Q2}", "{Q3}", "{Q4}", "{Q5}", "{Q6}", "{Q7}", "{Q8}"]
    )
    + ") ORDER BY id"
)


def _rule_body(sql: str) -> str:
    """A rule query without its leading CTEs, for reuse inside the gate."""
    return sql[len(SILVER_CTES):] if sql.startswith(SILVER_CTES) else sql


SILVER_QUALITY_GATE_SQL = SILVER_CTES + SILVER_QUALITY_GATE_SQL.format(
    Q1=_rule_body(RULE_REFERENTIAL_SQL), Q2=_rule_body(RULE_ID_FORMAT_SQL), Q3=_rule_body(RULE_UNIQUE_KEY_SQL),
    Q4=_rule_body(RULE_HIERARCHY_SQL), Q5=_rule_body(RULE_CUTOFF_SQL), Q6=_rule_body(RULE_COVERAGE_SQL),
    Q7=_rule_body(RULE_STRUCTURAL_NULLS_SQL), Q8=_rule_body(RULE_VOLUME_SQL),
)


def _repeated(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    all_null = " AND ".join(f"{c} IS NULL" for c in keys)
    return f"""
SELECT '{table}' AS tabela, '{",".join(keys)}' AS chave, repetidas, repetidas = 0 AS passou
FROM (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS repetidas
      FROM (SELECT {k}, count(*) AS n FROM {table} WHERE NOT ({all_null}) GROUP BY {k}))"""


EXPECT_UNIQUE_SQL = (_repeated("municipios", ["id_municipio", "ano", "serie", "rede"]) + "\nUNION ALL"
                     + _repeated("metas_municipios", ["id_municipio", "ano", "rede"]))

EXPECT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulos, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passou FROM {t}"
    for t, c in [("municipios", "id_municipio"), ("municipios", "ano"), ("metas_municipios", "id_municipio"),
                 ("alunos", "id_municipio"), ("alunos", "id_aluno")]
)

_BETWEEN = [("municipios", "taxa_alfabetizacao", 0.0, 100.0)] + [
    ("metas_municipios", f"meta_alfabetizacao_{y}", 0.0, 100.0) for y in range(2024, 2031)
] + [("alunos", "proficiencia", 0.0, 1000.0)]

EXPECT_BETWEEN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, {lo}::DOUBLE AS minimo, {hi}::DOUBLE AS maximo, fora, fora = 0 AS passou "
    f"FROM (SELECT count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {lo} OR {c} > {hi}))::BIGINT AS fora FROM {t})"
    for t, c, lo, hi in _BETWEEN
)

EXPECT_IN_PARENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, 'id_municipio' AS coluna, fora, fora = 0 AS passou FROM ("
    f"SELECT count(*)::BIGINT AS fora FROM {t} c WHERE c.id_municipio IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM municipios p WHERE p.id_municipio = c.id_municipio))"
    for t in ("metas_municipios", "alunos")
)

BRONZE_EXPECTATIONS_SQL = f"""
WITH checks AS (
  SELECT tabela, passou FROM ({EXPECT_UNIQUE_SQL})
  UNION ALL SELECT tabela, passou FROM ({EXPECT_NOT_NULL_SQL})
  UNION ALL SELECT tabela, passou FROM ({EXPECT_BETWEEN_SQL})
  UNION ALL SELECT tabela, passou FROM ({EXPECT_IN_PARENT_SQL}))
SELECT tabela, bool_and(passou) AS passou, count(*)::INTEGER AS expectativas FROM checks GROUP BY tabela ORDER BY tabela"""
