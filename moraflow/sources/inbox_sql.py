"""Reference SQL (DuckDB dialect) for the inbox queries, written
independently of the DataFrame code as a test of it.  Tables are views named
after the warehouse tables (``inbox_files``, ``feed_settings``,
``loaded_files``)."""

from __future__ import annotations

# Files lying directly in a feed's inbox folder whose name matches its glob.
_MANIFEST = """manifest AS (
  SELECT f.empresa, f.orden, i.path, regexp_extract(i.path, '[^/]*$') AS nombre_archivo,
         i.length, i.modification_time, i.content
  FROM inbox_files i JOIN feed_settings f
    ON regexp_extract(i.path, '^(.*)/[^/]*$', 1) = f.inbox
   AND regexp_extract(i.path, '[^/]*$') GLOB f.patron)"""

FILE_MANIFEST_SQL = f"""WITH {_MANIFEST}
SELECT empresa, orden, path, nombre_archivo, length, modification_time FROM manifest ORDER BY orden, path"""

FILE_FINGERPRINT_SQL = """SELECT path, sha256(content) AS hash_archivo, octet_length(content) AS bytes FROM inbox_files"""

SNAPSHOT_DATE_FROM_NAME_SQL = f"""WITH {_MANIFEST},
stamped AS (SELECT path, nombre_archivo,
                   regexp_extract(nombre_archivo, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AS stamp FROM manifest)
SELECT path, nombre_archivo,
       CASE WHEN stamp = '' THEN CAST(now() AT TIME ZONE 'UTC' AS DATE)
            ELSE CAST(try_strptime(stamp, '%d-%m-%Y') AS DATE) END AS fecha_carga,
       stamp = '' OR try_strptime(stamp, '%d-%m-%Y') IS NOT NULL AS fecha_valida
FROM stamped"""

UNPROCESSED_FILES_SQL = f"""WITH {_MANIFEST}
SELECT empresa, path, nombre_archivo, sha256(content) AS hash_archivo FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM loaded_files l WHERE l.empresa = m.empresa
                  AND l.nombre_archivo = m.nombre_archivo AND l.hash_archivo = sha256(m.content))"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {_MANIFEST},
deliveries AS (
  SELECT empresa, nombre_archivo, sha256(content) AS hash_archivo FROM manifest
  UNION SELECT empresa, nombre_archivo, hash_archivo FROM loaded_files)
SELECT empresa, 'misma_huella' AS tipo, hash_archivo AS valor,
       list_sort(list(DISTINCT nombre_archivo)) AS nombres, [hash_archivo] AS huellas
FROM deliveries GROUP BY empresa, hash_archivo HAVING count(DISTINCT nombre_archivo) >= 2
UNION ALL
SELECT empresa, 'mismo_nombre', nombre_archivo, [nombre_archivo], list_sort(list(DISTINCT hash_archivo))
FROM deliveries GROUP BY empresa, nombre_archivo HAVING count(DISTINCT hash_archivo) >= 2"""

LATE_DELIVERIES_SQL = f"""WITH {_MANIFEST},
dated AS (SELECT empresa, nombre_archivo, modification_time,
                 CAST(try_strptime(regexp_extract(nombre_archivo, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'), '%d-%m-%Y') AS DATE) AS d
          FROM manifest)
SELECT empresa, nombre_archivo, d AS fecha_carga, modification_time,
       (epoch_us(modification_time) - epoch_us(CAST(d AS TIMESTAMP))) / 3600000000.0 AS horas_retraso
FROM dated
WHERE d IS NOT NULL AND (epoch_us(modification_time) - epoch_us(CAST(d AS TIMESTAMP))) / 3600000000.0 > 36"""
