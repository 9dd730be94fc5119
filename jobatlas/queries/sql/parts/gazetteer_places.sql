-- The city and country in each address of the gazetteer.
SELECT query,
       trim(CASE WHEN len(pieces) < 3 THEN pieces[1]
                 WHEN regexp_matches(pieces[-3], 'city|town|village|municipality') THEN pieces[-3]
                 WHEN regexp_matches(pieces[-2], 'city|town|village|municipality') THEN pieces[-2]
                 ELSE pieces[1] END, {{parts/white_space}}) AS city,
       trim(pieces[-1], {{parts/white_space}}) AS country
FROM (SELECT query, string_split(lower(address), ',') AS pieces FROM gazetteer WHERE address IS NOT NULL)
