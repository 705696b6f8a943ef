-- Alunos validos de 2024 por faixa de proximidade do ponto de corte
SELECT faixa_proximidade, alunos,
       round(100.0D * alunos / sum(alunos) OVER (), 1) AS percentual,
       round(proficiencia, 1) AS proficiencia_media
FROM (
  SELECT faixa_proximidade, count(*) AS alunos, avg(proficiencia) AS proficiencia
  FROM silver.fato_aluno
  WHERE ano = 2024 AND aluno_valido
  GROUP BY faixa_proximidade
)
ORDER BY proficiencia_media NULLS LAST, faixa_proximidade
