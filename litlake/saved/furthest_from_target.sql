-- Os 30 municipios comparaveis de 2024 mais distantes da meta
SELECT id_municipio, sigla_uf, regiao, round(taxa_alfabetizacao, 1) AS taxa_realizada,
       round(meta_alfabetizacao, 1) AS meta, round(distancia_meta, 1) AS distancia
FROM silver.meta_vs_resultado
WHERE ano = 2024 AND situacao_meta = 'comparavel'
ORDER BY distancia_meta NULLS LAST, id_municipio NULLS LAST
LIMIT 30
