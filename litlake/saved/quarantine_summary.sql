-- Linhas em quarentena por motivo
SELECT motivo_quarentena, count(*) AS linhas, count(DISTINCT id_municipio) AS municipios, count(DISTINCT sigla_uf) AS ufs
FROM silver.quarentena
GROUP BY motivo_quarentena
ORDER BY linhas DESC, motivo_quarentena
