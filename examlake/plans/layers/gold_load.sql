WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(nu_ano, '^ *([0-9]{4}) *$', 1) AS INTEGER) AS year
    FROM records_2022
    WHERE nu_nota_redacao IS NOT NULL
)
SELECT nu_inscricao AS inscricao, year AS nu_ano, tp_faixa_etaria AS faixa_etaria,
       * EXCLUDE (nu_inscricao, nu_ano, tp_faixa_etaria)
FROM dated
