-- A character beyond U+FFFF is made two, as it takes two UTF-16 code units.
SELECT DISTINCT * FROM products
WHERE length(regexp_replace(product_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 50
