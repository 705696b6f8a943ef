-- Municipios comparaveis que atingiram a meta de 2024 por regiao
SELECT regiao, municipios, atingiram,
       round(100.0D * atingiram / municipios, 1) AS percentual,
       round(taxa, 1) AS taxa_media, round(distancia, 1) AS distancia_media
FROM (
  SELECT regiao, count(*) AS municipios, count_if(atingiu_meta) AS atingiram,
         avg(taxa_alfabetizacao) AS taxa, avg(distancia_meta) AS distancia
  FROM silver.meta_vs_resultado
  WHERE ano = 2024 AND situacao_meta = 'comparavel'
  GROUP BY regiao
)
ORDER BY percentual DESC NULLS LAST, regiao NULLS LAST
