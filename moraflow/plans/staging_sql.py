"""Reference SQL (DuckDB dialect) for the staging, calendar and run-log
queries, written independently of the DataFrame code as a test of it."""

from __future__ import annotations

from moraflow.plans.reports_sql import _CLASS, _DAYS, _HASH, _SALE_DATE, _SALE_DATE_OK, _TIE_BREAK

CLASSIFY_ARREARS_SQL = f"""SELECT fecha_carga, empresa, numero_contrato, monto_por_cobrar, valor_en_mora,
       {_CLASS} AS clasificacion FROM staged_reports"""

DAYS_STATUS_SQL = f"""SELECT fecha_carga, empresa, numero_contrato, dias_impago, {_DAYS} AS estado_dias
FROM staged_reports"""

COMPOSITE_KEY_HASH_SQL = f"""SELECT DISTINCT vendedor, oficial_credito_solicitud, oficial_credito_archivos,
       oficial_credito_contrato, oficial_credito_llamada, {_HASH} AS oficial_credito_hash
FROM staged_reports"""

FIRST_ROW_PER_CUSTOMER_SQL = f"""SELECT fecha_carga, empresa, clave, numero_contrato, cedula, imei, nombre_cliente, marca, grupo
FROM (SELECT *, cedula AS clave,
             row_number() OVER (PARTITION BY fecha_carga, empresa, cedula
                                ORDER BY numero_contrato ASC NULLS LAST, {_TIE_BREAK}) AS rn
      FROM staged_reports WHERE cedula IS NOT NULL)
WHERE rn = 1"""

NON_NULL_CUSTOMER_SQL = """SELECT fecha_carga, empresa, numero_contrato, cedula AS clave
FROM staged_reports WHERE cedula IS NOT NULL"""

STAGED_SLICES_SQL = "SELECT DISTINCT empresa, fecha_carga FROM staged_reports"

# The last staged slice in load order: latest date, then latest feed position
# (lenders without a feed count as last).
LATEST_SLICE_SQL = """SELECT s.* FROM staged_reports s
JOIN (SELECT empresa, fecha_carga FROM (SELECT DISTINCT empresa, fecha_carga FROM staged_reports)
      LEFT JOIN feed_settings USING (empresa)
      ORDER BY fecha_carga DESC, coalesce(orden, 2147483647) DESC, empresa DESC LIMIT 1) t
USING (empresa, fecha_carga)"""

SLICE_FILTER_SQL = LATEST_SLICE_SQL

TYPE_SALE_DATE_SQL = f"""SELECT fecha_venta, {_SALE_DATE} AS fecha_venta_date, {_SALE_DATE_OK} AS ok
FROM (SELECT DISTINCT fecha_venta FROM staged_reports)"""

FEED_PROFILE_SQL = """SELECT empresa, fecha_carga, count(*) AS filas,
       count(*) FILTER (WHERE dias_impago IS NULL) AS dias_nulos,
       count(*) FILTER (WHERE dias_impago < 0) AS dias_negativos,
       min(monto_por_cobrar) AS min_por_cobrar, min(valor_en_mora) AS min_mora,
       count(*) FILTER (WHERE numero_contrato IS NULL) AS contratos_nulos,
       (SELECT count(*) FROM (SELECT numero_contrato FROM staged_reports r
                              WHERE r.empresa = s.empresa AND r.fecha_carga = s.fecha_carga
                                AND numero_contrato IS NOT NULL
                              GROUP BY numero_contrato HAVING count(*) > 1)) AS contratos_repetidos
FROM staged_reports s GROUP BY empresa, fecha_carga"""

CHECK_UNIQUE_KEYS_SQL = """SELECT fecha_carga, empresa, numero_contrato, count(*) AS filas
FROM staged_reports WHERE numero_contrato IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DIM_DATE_SQL = """SELECT CAST(d AS DATE) AS fecha, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
       CAST(day(d) AS INTEGER) AS dia, CAST(isodow(d) AS INTEGER) AS dia_semana, strftime(d, '%Y%m') AS anio_mes,
       CAST(date_trunc('month', d) AS DATE) AS inicio_mes
FROM (SELECT unnest(generate_series(min(fecha_carga), max(fecha_carga), INTERVAL 1 DAY)) AS d FROM staged_reports)"""

MONTHLY_PARTITION_LAYOUT_SQL = """SELECT strftime(fecha_carga, '%Y%m') AS mes, fecha_carga, empresa, count(*) AS filas
FROM staged_reports GROUP BY ALL"""

RUN_HISTORY_SQL = """SELECT run_id, empresa, status, rows_loaded, finished_at - started_at AS duracion, error_msg
FROM job_runs ORDER BY run_id"""

RECENT_RUNS_SQL = """SELECT run_id, empresa, status, rows_loaded, finished_at - started_at AS duracion, error_msg
FROM job_runs ORDER BY run_id DESC LIMIT 10"""

PROCESSED_FILES_SQL = """SELECT empresa, nombre_archivo, filas, fecha_carga, procesado_at
FROM loaded_files ORDER BY procesado_at, id"""

MISSING_DELIVERIES_SQL = """SELECT f.empresa, CAST(d AS DATE) AS fecha_carga
FROM feed_settings f,
     (SELECT unnest(generate_series(min(fecha_carga), max(fecha_carga), INTERVAL 1 DAY)) AS d
      FROM loaded_files WHERE fecha_carga IS NOT NULL) days
WHERE NOT EXISTS (SELECT 1 FROM loaded_files l WHERE l.empresa = f.empresa AND l.fecha_carga = CAST(d AS DATE))"""

LEDGER_STAGING_CONSISTENCY_SQL = """WITH staged AS (
  SELECT empresa, fecha_carga, count(*) AS filas_staging FROM staged_reports GROUP BY ALL),
latest AS (
  SELECT empresa, fecha_carga, filas AS filas_ledger FROM (
    SELECT *, row_number() OVER (PARTITION BY empresa, fecha_carga ORDER BY procesado_at DESC, id DESC) AS rn
    FROM loaded_files WHERE fecha_carga IS NOT NULL) WHERE rn = 1),
joined AS (
  SELECT coalesce(s.empresa, l.empresa) AS empresa, coalesce(s.fecha_carga, l.fecha_carga) AS fecha_carga,
         CASE WHEN l.empresa IS NULL THEN 'sin_ledger' WHEN s.empresa IS NULL THEN 'sin_staging'
              WHEN l.filas_ledger IS NOT NULL AND l.filas_ledger <> s.filas_staging THEN 'filas_distintas' END AS problema,
         l.filas_ledger, s.filas_staging
  FROM staged s FULL OUTER JOIN latest l ON s.empresa = l.empresa AND s.fecha_carga = l.fecha_carga)
SELECT * FROM joined WHERE problema IS NOT NULL"""

RUN_MONITOR_SQL = """SELECT empresa, fecha_carga, count(*) AS intentos, count(*) FILTER (WHERE status = 'failed') AS fallidos,
       arg_max(status, run_id) AS ultimo_estado, max(run_id) AS ultimo_run, arg_max(status, run_id) <> 'success' AS alerta
FROM job_runs GROUP BY empresa, fecha_carga"""

STAGING_SUMMARY_STREAM_SQL = f"""SELECT fecha_carga, empresa, {_CLASS} AS clasificacion, count(*) AS contratos,
       CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS total_por_cobrar,
       CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora
FROM staged_reports WHERE numero_contrato IS NOT NULL GROUP BY ALL"""

CHECK_FOREIGN_KEYS_SQL = """SELECT CAST(NULL AS DATE) AS fecha_carga, CAST(NULL AS BIGINT) AS empresa_key,
       CAST(NULL AS VARCHAR) AS numero_contrato, CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS valor
WHERE false"""
