SELECT DISTINCT * FROM territories
WHERE length(regexp_replace(territory_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 50
    AND length(regexp_replace(country_code, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 3
