WITH spelled AS (
    SELECT accession_number, upper(COLUMNS(['cusip', 'nameofissuer', 'titleofclass', 'figi']))
    FROM loaded_infotable
    WHERE cusip IS NOT NULL
), winners AS (
    SELECT cusip, attribute, spelling
    FROM (UNPIVOT spelled ON nameofissuer, titleofclass, figi INTO NAME attribute VALUE spelling)
    GROUP BY cusip, attribute, spelling
    QUALIFY row_number() OVER (PARTITION BY cusip, attribute ORDER BY count(DISTINCT accession_number) DESC, spelling) = 1
)
SELECT cusip,
    (SELECT spelling FROM winners w WHERE w.cusip = s.cusip AND attribute = 'nameofissuer') AS nameofissuer,
    (SELECT spelling FROM winners w WHERE w.cusip = s.cusip AND attribute = 'titleofclass') AS titleofclass,
    (SELECT spelling FROM winners w WHERE w.cusip = s.cusip AND attribute = 'figi') AS figi,
    count(DISTINCT s.nameofissuer) AS name_variants,
    count(DISTINCT accession_number) AS filings
FROM spelled s
GROUP BY cusip
