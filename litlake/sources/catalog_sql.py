"""DuckDB SQL stating the columns a Bronze discovery registers, used to
check it. Raw tables are expected as views named after them."""

from __future__ import annotations

CATALOG_DISCOVER_SQL = """
SELECT table_name AS tabela, column_name AS coluna,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS tipo,
       CAST(ordinal_position AS INTEGER) AS posicao
FROM information_schema.columns
WHERE table_name IN ('municipios', 'alfabetizacao', 'alunos', 'metas_municipios', 'metas_uf', 'metas_brasil',
                     'dicionario', 'retificacoes')
ORDER BY tabela, posicao"""
