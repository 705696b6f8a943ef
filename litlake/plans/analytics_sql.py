"""DuckDB SQL stating what the analytical reports return, used to check the
Spark plans. Raw tables are expected as views named after them."""

from __future__ import annotations

from litlake.plans.silver_sql import SILVER_CTES, pct, r1

ATTAINMENT_BY_REGION_SQL = SILVER_CTES + f"""
SELECT regiao, municipios, atingiram, {r1(pct('atingiram', 'municipios'))} AS percentual,
       {r1('taxa_media')} AS taxa_media, {r1('distancia_media')} AS distancia_media
FROM (SELECT regiao, count(*)::BIGINT AS municipios, count(*) FILTER (WHERE atingiu_meta)::BIGINT AS atingiram,
             avg(taxa_alfabetizacao) AS taxa_media, avg(distancia_meta) AS distancia_media
      FROM tvr WHERE ano = 2024 AND situacao_meta = 'comparavel' GROUP BY regiao)
ORDER BY percentual DESC NULLS LAST"""

ATTAINMENT_BY_STATE_SQL = SILVER_CTES + f"""
SELECT g.sigla_uf, s.regiao, municipios, atingiram, {r1(pct('atingiram', 'municipios'))} AS percentual
FROM (SELECT sigla_uf, count(*)::BIGINT AS municipios, count(*) FILTER (WHERE atingiu_meta)::BIGINT AS atingiram
      FROM tvr WHERE ano = 2024 AND situacao_meta = 'comparavel' GROUP BY sigla_uf) g
LEFT JOIN states s ON s.uf = g.sigla_uf
ORDER BY percentual DESC NULLS LAST, g.sigla_uf"""

BAND_DISTRIBUTION_SQL = SILVER_CTES + f"""
SELECT faixa_proximidade, alunos, {r1('100.0::DOUBLE * alunos / sum(alunos) OVER ()')} AS percentual,
       {r1('media')} AS proficiencia_media
FROM (SELECT faixa_proximidade, count(*)::BIGINT AS alunos, avg(proficiencia) AS media
      FROM fa WHERE ano = 2024 AND aluno_valido GROUP BY faixa_proximidade)
ORDER BY proficiencia_media NULLS LAST"""

FURTHEST_FROM_TARGET_SQL = SILVER_CTES + f"""
SELECT id_municipio, sigla_uf, regiao, {r1('taxa_alfabetizacao')} AS taxa_realizada,
       {r1('meta_alfabetizacao')} AS meta, {r1('distancia_meta')} AS distancia
FROM tvr WHERE ano = 2024 AND situacao_meta = 'comparavel'
ORDER BY distancia_meta ASC NULLS LAST, id_municipio ASC NULLS LAST
LIMIT 30"""

YEAR_OVER_YEAR_SQL = SILVER_CTES + f"""
, m AS (SELECT sigla_uf, ano, avg(taxa_alfabetizacao) AS taxa FROM fim
        WHERE rede_codigo = '3' AND ano IN (2023, 2024) AND sigla_uf IS NOT NULL GROUP BY sigla_uf, ano)
SELECT a.sigla_uf, {r1('a.taxa')} AS taxa_2023, {r1('b.taxa')} AS taxa_2024, {r1('b.taxa - a.taxa')} AS variacao
FROM m a JOIN m b ON a.sigla_uf = b.sigla_uf AND a.ano = 2023 AND b.ano = 2024
WHERE a.taxa IS NOT NULL AND b.taxa IS NOT NULL
ORDER BY b.taxa - a.taxa DESC"""

QUARANTINE_SUMMARY_SQL = SILVER_CTES + """
SELECT motivo_quarentena, count(*)::BIGINT AS linhas, count(DISTINCT id_municipio)::BIGINT AS municipios,
       count(DISTINCT sigla_uf)::BIGINT AS ufs
FROM qr GROUP BY motivo_quarentena ORDER BY linhas DESC"""

STATUS_COMPOSITION_SQL = SILVER_CTES + """
SELECT situacao_meta, count(*)::BIGINT AS linhas, count(DISTINCT id_municipio)::BIGINT AS municipios
FROM tvr GROUP BY situacao_meta ORDER BY linhas DESC"""

ATTAINMENT_RATE_SQL = SILVER_CTES + f"""
SELECT atingiram, comparaveis, coalesce({r1(pct('atingiram', 'comparaveis'))}, 0.0) AS percentual
FROM (SELECT count(*) FILTER (WHERE atingiu_meta)::BIGINT AS atingiram, count(*)::BIGINT AS comparaveis
      FROM tvr WHERE situacao_meta = 'comparavel')"""

WEIGHTED_RATE_SQL = SILVER_CTES + f"""
SELECT naive AS taxa_ingenua, weighted AS taxa_ponderada, weighted - naive AS diferenca
FROM (SELECT {pct('count(*) FILTER (WHERE alfabetizado)', 'count(*)')} AS naive,
             CASE WHEN count(*) FILTER (WHERE aluno_valido) = 0 THEN NULL
                  ELSE {pct('coalesce(sum(peso_aluno) FILTER (WHERE aluno_valido AND alfabetizado), 0)',
                            'sum(peso_aluno) FILTER (WHERE aluno_valido)')} END AS weighted
      FROM fa)"""

_MICRO = """count(*)::BIGINT AS alunos, count(*) FILTER (WHERE aluno_valido)::BIGINT AS validos,
       CASE WHEN sum(peso_aluno) FILTER (WHERE aluno_valido) = 0 THEN NULL
            ELSE 100.0::DOUBLE * coalesce(sum(peso_aluno) FILTER (WHERE aluno_valido AND alfabetizado), 0)
                 / sum(peso_aluno) FILTER (WHERE aluno_valido) END"""

SCHOOL_RATES_SQL = SILVER_CTES + f"""
SELECT ano, id_municipio, id_escola, {_MICRO} AS taxa_ponderada,
       avg(proficiencia) FILTER (WHERE aluno_valido) AS proficiencia_media
FROM fa GROUP BY ano, id_municipio, id_escola"""

MICRODATA_VS_PUBLISHED_SQL = SILVER_CTES + f"""
, micro AS (SELECT ano, id_municipio, rede_codigo, {_MICRO} AS taxa_microdados FROM fa
            GROUP BY ano, id_municipio, rede_codigo),
pub AS (SELECT ano, id_municipio, rede_codigo, avg(taxa_alfabetizacao) AS taxa_publicada FROM fim
        GROUP BY ano, id_municipio, rede_codigo)
SELECT m.*, p.taxa_publicada, m.taxa_microdados - p.taxa_publicada AS diferenca
FROM micro m LEFT JOIN pub p ON p.ano = m.ano AND p.id_municipio = m.id_municipio AND p.rede_codigo = m.rede_codigo"""

NEAR_CUTOFF_BY_MUNICIPALITY_SQL = SILVER_CTES + f"""
SELECT id_municipio, validos, proximo_abaixo, {pct('proximo_abaixo', 'validos')} AS percentual, ponderado
FROM (SELECT id_municipio, count(*)::BIGINT AS validos,
             count(*) FILTER (WHERE faixa_proximidade = 'proximo_abaixo')::BIGINT AS proximo_abaixo,
             coalesce(sum(peso_aluno) FILTER (WHERE faixa_proximidade = 'proximo_abaixo'), 0)::DOUBLE AS ponderado
      FROM fa WHERE ano = 2024 AND aluno_valido GROUP BY id_municipio)"""

_PANEL = """
, pm AS (SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS taxa FROM fim
         WHERE rede_codigo = '3' AND taxa_alfabetizacao IS NOT NULL AND ano IN (2023, 2024) AND id_municipio IS NOT NULL
         GROUP BY id_municipio, ano),
panel AS (
  SELECT a.id_municipio, s.uf AS sigla_uf, s.regiao, a.taxa AS taxa_2023, b.taxa AS taxa_2024, b.taxa - a.taxa AS variacao
  FROM pm a JOIN pm b ON a.id_municipio = b.id_municipio AND a.ano = 2023 AND b.ano = 2024
  LEFT JOIN states s ON s.code = substr(a.id_municipio, 1, 2))"""

BALANCED_PANEL_SQL = SILVER_CTES + _PANEL + "\nSELECT * FROM panel"

STALLED_MUNICIPALITIES_SQL = SILVER_CTES + _PANEL + f"""
SELECT sigla_uf, no_painel, estagnados, {pct('estagnados', 'no_painel')} AS percentual
FROM (SELECT sigla_uf, count(*)::BIGINT AS no_painel, count(*) FILTER (WHERE variacao <= 0)::BIGINT AS estagnados
      FROM panel WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf)
ORDER BY percentual DESC, sigla_uf"""

DISPERSION_BY_STATE_SQL = SILVER_CTES + """
SELECT sigla_uf, ano, count(*)::BIGINT AS municipios, avg(taxa_alfabetizacao) AS media,
       stddev_samp(taxa_alfabetizacao) AS desvio, min(taxa_alfabetizacao) AS minimo, max(taxa_alfabetizacao) AS maximo
FROM fim WHERE rede_codigo = '3' AND taxa_alfabetizacao IS NOT NULL AND sigla_uf IS NOT NULL
GROUP BY sigla_uf, ano"""

INDICATOR_WITH_COVERAGE_SQL = SILVER_CTES + """
SELECT r.ano, r.id_municipio, r.sigla_uf, r.regiao, r.rede_codigo, r.taxa_alfabetizacao, r.media_portugues,
       r.tem_distribuicao_nivel, (t.id_municipio IS NOT NULL) AS tem_meta
FROM fim r
LEFT JOIN (SELECT DISTINCT id_municipio, ano_meta FROM ftm WHERE meta_alfabetizacao IS NOT NULL) t
  ON t.id_municipio = r.id_municipio AND t.ano_meta = r.ano"""

TARGET_VS_RESULT_STATE_SQL = SILVER_CTES + """
, ftu AS (SELECT * FROM ft WHERE nivel_territorial = 'uf' AND rede_codigo = '5')
SELECT r.ano, r.sigla_uf, r.regiao, r.taxa_alfabetizacao, t.meta_alfabetizacao,
       r.taxa_alfabetizacao - t.meta_alfabetizacao AS distancia_meta,
       (r.taxa_alfabetizacao - t.meta_alfabetizacao) >= 0 AS atingiu_meta,
       CASE WHEN r.ano < 2024 THEN 'ano_base'
            WHEN t.meta_alfabetizacao IS NOT NULL THEN 'comparavel'
            WHEN h.sigla_uf IS NOT NULL THEN 'meta_nao_publicada'
            ELSE 'uf_sem_meta' END AS situacao_meta
FROM fiu r
LEFT JOIN ftu t ON t.sigla_uf = r.sigla_uf AND t.ano_meta = r.ano
LEFT JOIN (SELECT DISTINCT sigla_uf FROM ftu) h ON h.sigla_uf = r.sigla_uf
WHERE r.rede_codigo = '5'"""

ML_FEATURES_SQL = SILVER_CTES + f"""
, res AS (SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS taxa, avg(media_portugues) AS media_portugues
          FROM fim WHERE rede_codigo = '3' GROUP BY id_municipio, ano),
micro AS (SELECT id_municipio, ano, {_MICRO} AS taxa_microdados,
                 count(*) FILTER (WHERE aluno_valido AND faixa_proximidade = 'proximo_abaixo') AS below
          FROM fa WHERE rede_codigo = '3' GROUP BY id_municipio, ano)
SELECT r.id_municipio, r.ano, s.uf AS sigla_uf, s.regiao, r.taxa, r.media_portugues, p.taxa AS taxa_anterior,
       t.meta_alfabetizacao AS meta, coalesce(m.alunos, 0)::BIGINT AS alunos, coalesce(m.validos, 0)::BIGINT AS validos,
       m.taxa_microdados, {pct('m.below', 'm.validos')} AS pct_proximo_abaixo
FROM res r
LEFT JOIN res p ON p.id_municipio = r.id_municipio AND p.ano = r.ano - 1
LEFT JOIN ftm t ON t.id_municipio = r.id_municipio AND t.ano_meta = r.ano
LEFT JOIN micro m ON m.id_municipio = r.id_municipio AND m.ano = r.ano
LEFT JOIN states s ON s.code = substr(r.id_municipio, 1, 2)"""

ATTAINMENT_BY_LEVEL_SQL = SILVER_CTES + f"""
SELECT nivel_alfabetizacao, municipios, atingiram, {r1(pct('atingiram', 'municipios'))} AS percentual,
       {r1('distancia_media')} AS distancia_media
FROM (SELECT nivel_alfabetizacao, count(*)::BIGINT AS municipios,
             count(*) FILTER (WHERE atingiu_meta)::BIGINT AS atingiram, avg(distancia_meta) AS distancia_media
      FROM tvr WHERE ano = 2024 AND situacao_meta = 'comparavel' GROUP BY nivel_alfabetizacao)
ORDER BY nivel_alfabetizacao NULLS LAST"""

MICRODATA_VS_PUBLISHED_STATE_SQL = SILVER_CTES + f"""
, fa_net AS (
  SELECT * FROM fa WHERE sigla_uf IS NOT NULL
  UNION ALL
  SELECT * REPLACE ('5' AS rede_codigo) FROM fa WHERE sigla_uf IS NOT NULL AND rede_codigo IN ('2', '3')),
micro AS (SELECT ano, sigla_uf, rede_codigo, {_MICRO} AS taxa_microdados FROM fa_net
          GROUP BY ano, sigla_uf, rede_codigo),
pub AS (SELECT ano, sigla_uf, rede_codigo, avg(taxa_alfabetizacao) AS taxa_publicada FROM fiu
        GROUP BY ano, sigla_uf, rede_codigo)
SELECT m.*, p.taxa_publicada, m.taxa_microdados - p.taxa_publicada AS diferenca
FROM micro m LEFT JOIN pub p ON p.ano = m.ano AND p.sigla_uf = m.sigla_uf AND p.rede_codigo = m.rede_codigo"""

REQUIRED_YEARLY_GAIN_SQL = SILVER_CTES + """
, m AS (SELECT id_municipio,
               avg(taxa_alfabetizacao) FILTER (WHERE ano = 2024) AS taxa_base,
               avg(taxa_alfabetizacao) FILTER (WHERE ano = 2023) AS taxa_anterior
        FROM fim WHERE rede_codigo = '3' AND taxa_alfabetizacao IS NOT NULL AND ano IN (2023, 2024)
              AND id_municipio IS NOT NULL
        GROUP BY id_municipio)
SELECT m.id_municipio, s.uf AS sigla_uf, s.regiao, m.taxa_base AS taxa_2024, t.meta_alfabetizacao AS meta_2030,
       (t.meta_alfabetizacao - m.taxa_base) / 6.0 AS ganho_anual_necessario,
       m.taxa_base - m.taxa_anterior AS ganho_observado,
       (m.taxa_base - m.taxa_anterior) >= (t.meta_alfabetizacao - m.taxa_base) / 6.0 AS no_ritmo
FROM m
LEFT JOIN ftm t ON t.id_municipio = m.id_municipio AND t.ano_meta = 2030
LEFT JOIN states s ON s.code = substr(m.id_municipio, 1, 2)
WHERE m.taxa_base IS NOT NULL"""

ATTAINMENT_CERTAINTY_SQL = SILVER_CTES + f"""
, features AS (SELECT DISTINCT f.id_municipio, f.ano, f.sigla_uf, t.meta_alfabetizacao AS meta FROM fim f
               JOIN ftm t ON t.id_municipio = f.id_municipio AND t.ano_meta = f.ano
               WHERE f.rede_codigo = '3' AND t.meta_alfabetizacao IS NOT NULL),
sample AS (SELECT *, CASE WHEN alfabetizado THEN 100.0::DOUBLE ELSE 0 END AS y FROM fa
           WHERE rede_codigo = '3' AND aluno_valido AND peso_aluno > 0),
rates AS (SELECT id_municipio, ano, sum(peso_aluno * y) / sum(peso_aluno) AS taxa, sum(peso_aluno) AS peso FROM sample GROUP BY ALL),
schools AS (SELECT s.id_municipio, s.ano, s.id_escola, sum(s.peso_aluno * (s.y - r.taxa)) AS resto
            FROM sample s JOIN rates r USING (id_municipio, ano) GROUP BY ALL),
errors AS (SELECT id_municipio, ano, count(*) AS escolas, sum(resto * resto) AS restos FROM schools GROUP BY ALL),
certain AS (
  SELECT *, CASE WHEN escolas > 1 THEN sqrt(escolas / (escolas - 1) * restos) / peso END AS erro
  FROM features LEFT JOIN rates USING (id_municipio, ano) LEFT JOIN errors USING (id_municipio, ano)),
bounds AS (SELECT *, round(taxa - 1.96 * erro, 6) AS inferior, round(taxa + 1.96 * erro, 6) AS superior FROM certain)
SELECT id_municipio, ano, sigla_uf, meta, coalesce(escolas, 0)::BIGINT AS escolas, round(taxa, 6) AS taxa, round(erro, 6) AS erro_padrao,
       inferior AS limite_inferior, superior AS limite_superior,
       CASE WHEN superior < meta THEN 'abaixo' WHEN inferior >= meta THEN 'acima' WHEN erro IS NOT NULL THEN 'incerto' END AS veredito
FROM bounds"""

# Each level's mean is taken over the rows of its groups, from the year down.
_NESTED = ["ano", "regiao", "sigla_uf", "id_municipio", "id_escola"]
_MEANS = ", ".join(
    f"sum(w * x) OVER (PARTITION BY {', '.join(_NESTED[:i + 1])}) / sum(w) OVER (PARTITION BY {', '.join(_NESTED[:i + 1])}) AS m{i}"
    for i in range(len(_NESTED)))
_PARTS = " UNION ALL ".join(
    f"SELECT ano, '{name}' AS nivel, {groups} AS grupos, sum(w * ({own} - m{i}) ** 2) / sum(w) AS v FROM means GROUP BY ano"
    for i, (name, own, groups) in enumerate([
        *[(name, f"m{i}", f"count(DISTINCT ({', '.join(['ano', *_NESTED[1:i + 1]])}))")
          for i, name in enumerate(["regiao", "uf", "municipio", "escola"], 1)],
        ("aluno", "x", "count(*)")]))
INEQUALITY_SOURCES_SQL = SILVER_CTES + f"""
, scores AS (SELECT {', '.join(_NESTED)}, proficiencia AS x, peso_aluno AS w FROM fa
             WHERE aluno_valido AND proficiencia IS NOT NULL AND peso_aluno > 0),
means AS (SELECT *, {_MEANS} FROM scores), parts AS ({_PARTS})
SELECT ano, nivel, grupos, round(v, 6) AS variancia, round({pct('v', 'sum(v) OVER (PARTITION BY ano)')}, 6) AS percentual FROM parts"""

_RELEASE_KEYS = ["ano", "rede_codigo", "sigla_uf", "id_municipio", "id_escola"]


def _release_level(level: str, source: str, keys: list[str]) -> str:
    """A level's groups, and the rows of those that are not safe."""
    same = " AND ".join(f"r.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return f"""
g_{level} AS (
  SELECT {', '.join(keys)}, count(DISTINCT id_aluno) AS alunos, count(*) FILTER (WHERE aluno_valido) AS validos,
         {pct("coalesce(sum(peso_aluno) FILTER (WHERE aluno_valido AND alfabetizado), 0)", "sum(peso_aluno) FILTER (WHERE aluno_valido)")} AS taxa_ponderada,
         avg(proficiencia) FILTER (WHERE aluno_valido) AS proficiencia_media,
         count(DISTINCT id_aluno) FILTER (WHERE aluno_valido) >= 10 AND count(*) FILTER (WHERE aluno_valido AND alfabetizado) > 0
           AND count(*) FILTER (WHERE aluno_valido AND NOT alfabetizado) > 0 AS segura
  FROM {source} GROUP BY ALL),
rest_{level} AS (SELECT r.* FROM {source} r JOIN g_{level} g ON {same} WHERE NOT g.segura)"""


_RELEASE = {"escola": 5, "municipio": 4, "uf": 3, "brasil": 2}
_SOURCES = ["fa", "rest_escola", "rest_municipio", "rest_uf"]
STUDENT_RELEASE_SQL = SILVER_CTES + ", " + ",".join(
    _release_level(level, source, _RELEASE_KEYS[:n]) for (level, n), source in zip(_RELEASE.items(), _SOURCES)
) + " UNION ALL ".join(
    f"""
SELECT ano, rede_codigo, '{level}' AS nivel, {', '.join(k if i < n else f'NULL::VARCHAR AS {k}' for i, k in enumerate(_RELEASE_KEYS) if i > 1)},
       alunos, validos, taxa_ponderada, proficiencia_media FROM g_{level} WHERE segura""" for level, n in _RELEASE.items())
