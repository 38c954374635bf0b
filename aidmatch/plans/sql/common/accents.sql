-- Every letter that an ASCII letter and one or two combining accents compose into.
WITH RECURSIVE composed(plain, letter) AS (
    SELECT chr(code::INT), chr(code::INT) FROM range(65, 123) t(code) WHERE code NOT BETWEEN 91 AND 96
    UNION
    SELECT plain, nfc_normalize(letter || chr(mark::INT))
    FROM composed, range(768, 880) t(mark)
    WHERE length(nfc_normalize(letter || chr(mark::INT))) = 1
)
SELECT string_agg(letter, '' ORDER BY letter) AS accented, string_agg(plain, '' ORDER BY letter) AS plain FROM composed
