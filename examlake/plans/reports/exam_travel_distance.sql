WITH points AS (
    SELECT co_municipio,
           CASE WHEN isfinite(latitude) AND isfinite(longitude)
                THEN [cos(radians(latitude)) * cos(radians(longitude)),
                      cos(radians(latitude)) * sin(radians(longitude)),
                      sin(radians(latitude))] END AS point
    FROM municipalities
),
journeys AS (
    SELECT co_municipio_esc, nu_nota_redacao, co_municipio_esc <> co_municipio_prova AS away,
           2 * 6371 * asin(list_distance(home.point, site.point) / 2) AS km
    FROM records_2022
    JOIN points AS home ON home.co_municipio = co_municipio_esc
    JOIN points AS site ON site.co_municipio = co_municipio_prova
)
SELECT co_municipio_esc, count(*) AS pupils, count(*) FILTER (away) AS travellers,
       count(*) FILTER (away AND nu_nota_redacao IS NULL) AS absent_travellers,
       avg(km) FILTER (away) AS mean_km, max(km) FILTER (away) AS max_km
FROM journeys
GROUP BY ALL
