"""Declared schemas: the single source for conforming, catalog declaration
and streaming reads.

Silver tables have fixed column order and types. Bronze tables are copied
unchanged, but streams need their schema declared up front.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEVELS = [f"proporcao_aluno_nivel_{i}" for i in range(9)]
TARGET_YEARS = list(range(2024, 2031))


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from 'name type, ...' text."""
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


_LEVELS_SPEC = ", ".join(f"{c} double" for c in LEVELS)
_TARGETS_SPEC = ", ".join(f"meta_alfabetizacao_{y} double" for y in TARGET_YEARS)

# ---- Bronze (raw) tables, as published ------------------------------------
BRONZE: dict[str, StructType] = {
    "municipios": _schema(
        "ano bigint, id_municipio string, serie string, rede string, "
        f"taxa_alfabetizacao double, media_portugues double, {_LEVELS_SPEC}"
    ),
    "alfabetizacao": _schema(
        "ano bigint, sigla_uf string, serie string, rede string, "
        f"taxa_alfabetizacao double, media_portugues double, {_LEVELS_SPEC}"
    ),
    "alunos": _schema(
        "ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, "
        "serie string, rede string, presenca string, preenchimento_caderno string, "
        "alfabetizado string, proficiencia double, peso_aluno double"
    ),
    "metas_municipios": _schema(
        f"ano bigint, id_municipio string, rede string, taxa_alfabetizacao double, {_TARGETS_SPEC}, "
        "nivel_alfabetizacao string, percentual_participacao double"
    ),
    "metas_uf": _schema(
        f"ano bigint, sigla_uf string, rede string, taxa_alfabetizacao double, {_TARGETS_SPEC}, "
        "percentual_participacao double"
    ),
    "metas_brasil": _schema(
        f"ano bigint, rede string, taxa_alfabetizacao double, {_TARGETS_SPEC}, "
        "percentual_participacao double"
    ),
    "dicionario": _schema("id_tabela string, nome_coluna string, chave string, valor string"),
    "retificacoes": _schema(
        "id_evento bigint, publicado_em timestamp, recebido_em timestamp, fonte string, "
        "tipo string, tabela string, ano bigint, id_municipio string, rede string, "
        "serie string, campo string, valor double, observacao string"
    ),
}

# Order in which raw tables are landed.
BRONZE_SOURCES = [
    "municipios",
    "alfabetizacao",
    "alunos",
    "metas_municipios",
    "metas_uf",
    "metas_brasil",
    "dicionario",
]

# ---- Silver (conformed) tables ---------------------------------------------
_TVR_SPEC = (
    "ano int, id_municipio string, codigo_uf string, sigla_uf string, regiao string, "
    "rede_codigo string, rede_nome string, taxa_alfabetizacao double, media_portugues double, "
    "meta_alfabetizacao double, nivel_alfabetizacao int, distancia_meta double, "
    "atingiu_meta boolean, situacao_meta string"
)

SILVER: dict[str, StructType] = {
    "dim_territorio": _schema(
        "id_municipio string, codigo_uf string, sigla_uf string, regiao string, nome_municipio string"
    ),
    "dim_rede": _schema("rede_codigo string, rede_nome string, rede_descricao string"),
    "fato_indicador_municipio": _schema(
        "ano int, id_municipio string, codigo_uf string, sigla_uf string, regiao string, "
        "serie string, rede_codigo string, rede_nome string, taxa_alfabetizacao double, "
        f"media_portugues double, tem_distribuicao_nivel boolean, {_LEVELS_SPEC}"
    ),
    "fato_indicador_uf": _schema(
        "ano int, sigla_uf string, regiao string, serie string, rede_codigo string, "
        "rede_nome string, taxa_alfabetizacao double, media_portugues double, "
        f"tem_distribuicao_nivel boolean, {_LEVELS_SPEC}"
    ),
    "fato_aluno": _schema(
        "ano int, id_aluno string, id_municipio string, id_escola string, codigo_uf string, "
        "sigla_uf string, regiao string, serie string, caderno string, rede_codigo string, "
        "rede_nome string, presente boolean, prova_preenchida boolean, aluno_valido boolean, "
        "alfabetizado boolean, proficiencia double, distancia_corte double, "
        "faixa_proximidade string, peso_aluno double"
    ),
    "fato_meta": _schema(
        "nivel_territorial string, safra int, ano_meta int, id_municipio string, sigla_uf string, "
        "rede_codigo string, rede_nome string, meta_alfabetizacao double, "
        "taxa_alfabetizacao double, percentual_participacao double, nivel_alfabetizacao int"
    ),
    "meta_vs_resultado": _schema(_TVR_SPEC),
    "quarentena": _schema(_TVR_SPEC + ", motivo_quarentena string, origem string"),
}

# Where each Silver table lives below the Silver root.
SILVER_FOLDERS: dict[str, str] = {
    "dim_territorio": "dimensoes/dim_territorio",
    "dim_rede": "dimensoes/dim_rede",
    "fato_indicador_municipio": "fatos/fato_indicador_municipio",
    "fato_indicador_uf": "fatos/fato_indicador_uf",
    "fato_aluno": "fatos/fato_aluno",
    "fato_meta": "fatos/fato_meta",
    "meta_vs_resultado": "integracao/meta_vs_resultado",
    "quarentena": "quarentena",
}
