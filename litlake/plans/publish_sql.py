"""DuckDB SQL stating the row reports of the landing and Silver jobs, used
to check them. Raw tables are expected as views named after them."""

from __future__ import annotations

from litlake import schemas
from litlake.plans import analytics_sql as A
from litlake.plans.quality_sql import SILVER_QUALITY_GATE_SQL
from litlake.plans.silver_sql import SILVER_CTES

BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, count(*)::BIGINT AS linhas FROM {t}" for t in schemas.BRONZE_SOURCES
)

_SILVER_CTE_BY_TABLE = {
    "dim_rede": "(SELECT * FROM net_names)",
    "dim_territorio": "dim",
    "fato_indicador_municipio": "fim",
    "fato_indicador_uf": "fiu",
    "fato_aluno": "fa",
    "fato_meta": "ft",
    "meta_vs_resultado": "tvr",
    "quarentena": "qr",
}

SILVER_BUILD_SQL = SILVER_CTES + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS camada, '{t}' AS tabela, count(*)::BIGINT AS linhas FROM {t}"
     for t in ["municipios", "alfabetizacao", "alunos", "metas_municipios", "metas_uf", "metas_brasil"]]
    + [f"SELECT 'silver' AS camada, '{t}' AS tabela, count(*)::BIGINT AS linhas FROM {cte}"
       for t, cte in _SILVER_CTE_BY_TABLE.items()]
)

SILVER_STAGED_PUBLISH_SQL = SILVER_CTES + ", gate AS (" + SILVER_QUALITY_GATE_SQL[len(SILVER_CTES):] + ")\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {_SILVER_CTE_BY_TABLE[t]})::BIGINT AS linhas, "
        f"NOT EXISTS (SELECT 1 FROM gate WHERE bloqueia) AS publicada"
        for t in schemas.SILVER
    )

_SAVED = [
    ("attainment_by_region", A.ATTAINMENT_BY_REGION_SQL, "Municipios comparaveis que atingiram a meta de 2024 por regiao"),
    ("band_distribution", A.BAND_DISTRIBUTION_SQL, "Alunos validos de 2024 por faixa de proximidade do ponto de corte"),
    ("furthest_from_target", A.FURTHEST_FROM_TARGET_SQL, "Os 30 municipios comparaveis de 2024 mais distantes da meta"),
    ("year_over_year", A.YEAR_OVER_YEAR_SQL, "Variacao da taxa media da rede municipal por UF entre 2023 e 2024"),
    ("quarantine_summary", A.QUARANTINE_SUMMARY_SQL, "Linhas em quarentena por motivo"),
]

NAMED_QUERY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS consulta, (SELECT count(*) FROM ({sql}))::BIGINT AS linhas, '{desc}' AS descricao"
    for name, sql, desc in _SAVED
)


# Rows of each Gold table, from the analytical statements.
GOLD_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tabela, (SELECT count(*) FROM ({sql}))::BIGINT AS linhas"
    for name, sql in [
        ("indicador_municipio_cobertura", A.INDICATOR_WITH_COVERAGE_SQL),
        ("meta_vs_resultado_uf", A.TARGET_VS_RESULT_STATE_SQL),
        ("painel_balanceado", A.BALANCED_PANEL_SQL),
        ("dispersao_uf", A.DISPERSION_BY_STATE_SQL),
        ("atributos_modelo", A.ML_FEATURES_SQL),
    ]
)
