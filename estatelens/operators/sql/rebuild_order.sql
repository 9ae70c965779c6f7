WITH RECURSIVE sides AS (
  SELECT DISTINCT
    CASE WHEN referencing_database IS NOT NULL AND referencing_schema IS NOT NULL AND referencing_object_name IS NOT NULL
         THEN {'d': referencing_database, 's': referencing_schema, 'n': referencing_object_name} END AS a,
    CASE WHEN referenced_database IS NOT NULL AND referenced_schema IS NOT NULL AND referenced_object_name IS NOT NULL
         THEN {'d': referenced_database, 's': referenced_schema, 'n': referenced_object_name} END AS b
  FROM object_dependencies
), links AS (SELECT a, b FROM sides WHERE a IS NOT NULL AND b IS NOT NULL),
objects AS (SELECT a AS o FROM sides WHERE a IS NOT NULL UNION SELECT b FROM sides WHERE b IS NOT NULL),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
circular AS (SELECT DISTINCT a AS o FROM reach WHERE b IN (SELECT a FROM reach WHERE a = b)),
paths AS (
  SELECT o, 0 AS wave FROM objects WHERE o NOT IN (SELECT o FROM circular)
  UNION SELECT l.a, p.wave + 1 FROM paths p JOIN links l ON l.b = p.o WHERE l.a NOT IN (SELECT o FROM circular)
)
SELECT x.o.d AS object_database, x.o.s AS object_schema, x.o.n AS object_name,
  (SELECT max(wave) FROM paths p WHERE p.o = x.o) AS wave,
  (SELECT count(*) FROM links WHERE a = x.o) AS n_references,
  (SELECT count(*) FROM links WHERE b = x.o) AS n_referenced_by
FROM objects x
