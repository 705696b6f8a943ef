"""DuckDB SQL stating what the streams hold once the whole feed has
arrived, used to check that the streamed results equal one batch
computation. Raw tables are expected as views named after them."""

from __future__ import annotations

_EARLIEST = """
SELECT * FROM retificacoes
QUALIFY row_number() OVER (PARTITION BY id_evento ORDER BY recebido_em) = 1"""

CORRECTIONS_LANDING_SQL = _EARLIEST

STREAM_CORRECTIONS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', publicado_em) AS DATE) AS dia, tipo, count(*)::BIGINT AS eventos,
       max(epoch_us(recebido_em) - epoch_us(publicado_em)) / 3600000000.0 AS atraso_maximo_horas
FROM ({_EARLIEST}) GROUP BY ALL ORDER BY dia, tipo"""

STREAM_STUDENT_RATES_SQL = """
SELECT ano, id_municipio, count(*)::BIGINT AS alunos,
       count(*) FILTER (WHERE presenca = '1' AND preenchimento_caderno = '1')::BIGINT AS validos,
       CASE WHEN sum(w) FILTER (WHERE v) = 0 THEN NULL
            ELSE 100.0::DOUBLE * coalesce(sum(w) FILTER (WHERE v AND alfabetizado = '1'), 0) / sum(w) FILTER (WHERE v)
       END AS taxa_ponderada
FROM (SELECT *, coalesce(presenca = '1' AND preenchimento_caderno = '1', false) AS v,
             CASE WHEN isnan(peso_aluno) THEN NULL ELSE peso_aluno END AS w FROM alunos)
GROUP BY ano, id_municipio"""
