WITH RECURSIVE events AS (SELECT * FROM table_lineage WHERE event_date >= DATE '{start_date}' AND source_table_full_name IS NOT NULL),
reads AS (SELECT source_table_full_name AS name, count(*) AS n, max(event_date) AS last_read
          FROM events WHERE target_table_full_name IS NULL GROUP BY ALL),
flows AS (SELECT DISTINCT source_table_full_name AS a, target_table_full_name AS b FROM events WHERE target_table_full_name IS NOT NULL),
steps AS (SELECT name, 0 AS k FROM reads
          UNION SELECT f.a, s.k + 1 FROM steps s JOIN flows f ON f.b = s.name WHERE s.k < 40)
SELECT t.table_catalog, t.table_schema, t.table_name, t.detail.size_in_bytes AS size_in_bytes,
  coalesce(r.n, 0) AS n_reads, r.last_read, (SELECT min(k) FROM steps s
    WHERE s.name = t.table_catalog || '.' || t.table_schema || '.' || t.table_name) AS steps_to_read
FROM lakehouse_tables t LEFT JOIN reads r ON r.name = t.table_catalog || '.' || t.table_schema || '.' || t.table_name
