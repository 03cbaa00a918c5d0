-- A grid label per person, rounded draw keyed by dni (seed 42, stream persona.label).
SELECT dni,
       ['Gandalf', 'Dumbledore', 'Theodore', 'Clarkson', 'Crawley', 'Fernandez', 'Aquamenti', 'Cicerus',
        'Tiffany', 'Polka', 'Beer', 'Glasses', 'Cigar'][1 + CAST(floor(u * 12 + 0.5) AS BIGINT)] AS label
FROM (SELECT dni, CAST(('0x' || substr(md5('42|persona.label|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT)
                  / 4503599627370496.0 AS u FROM persona) AS d
