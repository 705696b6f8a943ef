"""DuckDB SQL stating the corrected municipal results, used to check the
Spark merge. Raw tables are expected as views named after them."""

from __future__ import annotations

from litlake import schemas
from litlake.plans.silver_sql import silver_ctes

def _merge_sql(table: str, address: list[str]) -> str:
    fields = schemas.BRONZE[table].fields
    measures = [f.name for f in fields if f.name not in address and f.dataType.simpleString() == "double"]
    keys = ", ".join(address)
    joins = "\n".join(
        f"LEFT JOIN w w{i} ON w{i}.campo = '{c}' AND " + " AND ".join(f"w{i}.{a} = m.{a}" for a in address)
        for i, c in enumerate(measures)
    )
    columns = []
    for f in fields:
        if f.name in measures:
            i = measures.index(f.name)
            columns.append(f"CASE WHEN w{i}.campo IS NOT NULL THEN w{i}.v ELSE m.{f.name} END AS {f.name}")
        else:
            columns.append(f"m.{f.name}")
    return f"""
WITH w AS (
  SELECT * FROM (
    SELECT {keys}, campo, CASE WHEN tipo = 'remocao' THEN NULL ELSE valor END AS v,
           row_number() OVER (PARTITION BY {keys}, campo ORDER BY publicado_em DESC, id_evento DESC) AS rn
    FROM retificacoes WHERE tabela = '{table}') WHERE rn = 1)
SELECT {", ".join(columns)}
FROM {table} m
{joins}"""


CORRECTIONS_MERGE_SQL = _merge_sql("municipios", ["ano", "id_municipio", "serie", "rede"])
CORRECTIONS_MERGE_TARGETS_SQL = _merge_sql("metas_municipios", ["ano", "id_municipio", "rede"])

CORRECTIONS_FEED_PROFILE_SQL = """
WITH per_event AS (
  SELECT id_evento, count(*) AS entregas, min(recebido_em) AS primeiro,
         any_value(publicado_em) AS publicado_em, any_value(fonte) AS fonte, any_value(tipo) AS tipo,
         any_value(valor) AS valor
  FROM retificacoes GROUP BY id_evento)
SELECT fonte, tipo, sum(entregas)::BIGINT AS linhas, count(*)::BIGINT AS eventos,
       (sum(entregas) - count(*))::BIGINT AS reentregas,
       count(*) FILTER (WHERE (epoch_us(primeiro) - epoch_us(publicado_em)) / 3600000000.0 > 24)::BIGINT AS atrasados,
       count(*) FILTER (WHERE epoch_us(primeiro) < epoch_us(publicado_em))::BIGINT AS antecipados,
       count(*) FILTER (WHERE valor IS NULL AND tipo <> 'remocao')::BIGINT AS sem_valor
FROM per_event GROUP BY fonte, tipo ORDER BY fonte, tipo"""


# Target-versus-result over results and targets with the feed applied.
TARGET_VS_RESULT_CORRECTED_SQL = (
    f"WITH municipios_corrigidos AS ({CORRECTIONS_MERGE_SQL}),\n"
    f"metas_municipios_corrigidas AS ({CORRECTIONS_MERGE_TARGETS_SQL}),"
    + silver_ctes("municipios_corrigidos", "metas_municipios_corrigidas")[len("WITH"):]
    + "SELECT * FROM tvr"
)

DISPUTED_VALUES_SQL = """
WITH e AS (
  SELECT DISTINCT id_evento, publicado_em, fonte, tabela, ano, id_municipio, rede, serie, campo,
         CASE WHEN tipo <> 'remocao' AND NOT isnan(valor) THEN valor END AS valor FROM retificacoes),
said AS (
  SELECT * FROM e QUALIFY row_number() OVER (
    PARTITION BY tabela, ano, id_municipio, rede, serie, campo, fonte ORDER BY publicado_em DESC, id_evento DESC) = 1),
disputed AS (
  SELECT tabela, ano, id_municipio, rede, serie, campo, max((publicado_em, id_evento)) AS newest FROM said
  GROUP BY ALL HAVING count(DISTINCT coalesce(valor::VARCHAR, 'none')) > 1)
SELECT s.tabela, s.ano, s.id_municipio, s.rede, s.serie, s.campo, s.fonte, s.valor, s.publicado_em, s.id_evento,
       s.id_evento = d.newest[2] AS vigente
FROM said s JOIN disputed d ON s.tabela = d.tabela AND s.ano = d.ano AND s.id_municipio = d.id_municipio AND s.rede = d.rede
  AND s.serie IS NOT DISTINCT FROM d.serie AND s.campo = d.campo"""
