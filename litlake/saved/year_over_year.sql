-- Variacao da taxa media da rede municipal por UF entre 2023 e 2024
SELECT sigla_uf, round(t1, 1) AS taxa_2023, round(t2, 1) AS taxa_2024, round(t2 - t1, 1) AS variacao
FROM (
  SELECT sigla_uf,
         avg(CASE WHEN ano = 2023 THEN taxa_alfabetizacao END) AS t1,
         avg(CASE WHEN ano = 2024 THEN taxa_alfabetizacao END) AS t2
  FROM silver.fato_indicador_municipio
  WHERE rede_codigo = '3' AND ano IN (2023, 2024)
  GROUP BY sigla_uf
)
WHERE t1 IS NOT NULL AND t2 IS NOT NULL
ORDER BY t2 - t1 DESC, sigla_uf NULLS LAST
