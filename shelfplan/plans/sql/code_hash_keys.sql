-- needs: article_master
SELECT article_code,
       CAST(CASE WHEN h32 >= 2147483648 THEN h32 - 4294967296 ELSE h32 END AS INTEGER) AS hash32,
       CAST(CASE WHEN h64 >= CAST(9223372036854775808 AS HUGEINT) THEN h64 - CAST(18446744073709551616 AS HUGEINT) ELSE h64 END AS BIGINT) AS hash64
FROM (
    SELECT article_code, CAST(('0x' || substr(md5(article_code), 1, 8)) AS BIGINT) AS h32,
           CAST(CAST(('0x' || substr(md5(article_code), 1, 16)) AS UBIGINT) AS HUGEINT) AS h64
    FROM article_master
)
