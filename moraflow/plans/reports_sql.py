"""Reference SQL (DuckDB dialect) stating what the star-derived reports
return, written independently of the DataFrame code as a test of it.

Tables are read as views named after the warehouse tables
(``staged_reports``, ``feed_settings``, ``loaded_files``, ``job_runs``).
"""

from __future__ import annotations

# A sale date the star accepts: blank, yyyy-MM-dd, 'yyyy-MM-dd HH:mm:ss' or
# d/M/yyyy, and a real calendar date.
_SALE_DATE_OK = """(
  fecha_venta IS NULL OR trim(fecha_venta) = ''
  OR (regexp_full_match(trim(fecha_venta), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(trim(fecha_venta), '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match(trim(fecha_venta), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(trim(fecha_venta), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(trim(fecha_venta), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(trim(fecha_venta), '%d/%m/%Y') IS NOT NULL))"""

_SALE_DATE = """CASE
  WHEN regexp_full_match(trim(fecha_venta), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(trim(fecha_venta), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(trim(fecha_venta), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN CAST(try_strptime(trim(fecha_venta), '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match(trim(fecha_venta), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN CAST(try_strptime(trim(fecha_venta), '%d/%m/%Y') AS DATE)
END"""

_CLASS = """CASE WHEN coalesce(monto_por_cobrar, 0) = 0 THEN 'EXCLUIDO'
  WHEN coalesce(valor_en_mora, 0) = 0 THEN 'PREVENTIVA' ELSE 'MORA' END"""

_DAYS = """CASE WHEN dias_impago IS NULL THEN 'SIN_DATO' WHEN dias_impago < 0 THEN 'ADELANTADO'
  WHEN dias_impago = 0 THEN 'AL_DIA' ELSE 'EN_MORA' END"""

_HASH = """md5(coalesce(vendedor, '') || '|' || coalesce(oficial_credito_solicitud, '') || '|'
  || coalesce(oficial_credito_archivos, '') || '|' || coalesce(oficial_credito_contrato, '') || '|'
  || coalesce(oficial_credito_llamada, ''))"""

# Remaining staging columns after the contract number, in table order, as
# first-row tie-breakers (NULL last).
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "cedula", "nombre_cliente", "apellido_cliente", "distribuidor", "vendedor", "marca", "modelo", "imei",
        "fecha_venta", "grupo", "estado_dispositivo", "contrato_refinanciado", "plazo", "costo", "entrada",
        "monto_total", "monto_por_cobrar", "valor_en_mora", "valor_cuota", "numero_cuota", "dias_impago",
        "telefono_1", "telefono_2", "telefono_final", "telefono_ref", "direccion_cliente", "correo_cliente",
        "oficial_credito_solicitud", "oficial_credito_archivos", "oficial_credito_contrato",
        "oficial_credito_llamada",
    ]
)

# The star rebuilt from staging: usable slices, fact rows with natural keys,
# and the current members of the customer, device, contract and officer
# dimensions.
STAR_CTES = f"""
bad_slices AS (
  SELECT fecha_carga, empresa FROM staged_reports WHERE numero_contrato IS NOT NULL
  GROUP BY fecha_carga, empresa, numero_contrato HAVING count(*) > 1
  UNION
  SELECT fecha_carga, empresa FROM staged_reports WHERE NOT {_SALE_DATE_OK}
),
usable AS (
  SELECT s.*, coalesce(f.orden, 2147483647) AS feed_order
  FROM staged_reports s LEFT JOIN feed_settings f USING (empresa)
  WHERE NOT EXISTS (SELECT 1 FROM bad_slices b WHERE b.fecha_carga = s.fecha_carga AND b.empresa = s.empresa)
),
fact AS (
  SELECT fecha_carga, empresa, numero_contrato, cedula, imei, distribuidor, {_HASH} AS oficial_credito_hash,
         monto_por_cobrar, valor_en_mora, dias_impago, costo, entrada, monto_total, valor_cuota, numero_cuota,
         plazo, {_CLASS} AS clasificacion, {_DAYS} AS estado_dias
  FROM usable WHERE numero_contrato IS NOT NULL
),
customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT cedula, nombre_cliente, apellido_cliente, telefono_1, telefono_2, telefono_final, telefono_ref,
           direccion_cliente, correo_cliente,
           row_number() OVER (PARTITION BY cedula ORDER BY fecha_carga DESC, feed_order DESC, empresa DESC,
                              numero_contrato ASC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM usable WHERE cedula IS NOT NULL) WHERE rn = 1
),
devices AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT imei, marca, modelo,
           row_number() OVER (PARTITION BY imei ORDER BY fecha_carga DESC, feed_order DESC, empresa DESC,
                              numero_contrato ASC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM usable WHERE imei IS NOT NULL) WHERE rn = 1
),
contract_last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT numero_contrato, grupo, estado_dispositivo,
           row_number() OVER (PARTITION BY numero_contrato ORDER BY fecha_carga DESC, feed_order DESC, empresa DESC) AS rn
    FROM usable WHERE numero_contrato IS NOT NULL) WHERE rn = 1
),
contract_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT numero_contrato, {_SALE_DATE} AS fecha_venta, contrato_refinanciado,
           row_number() OVER (PARTITION BY numero_contrato ORDER BY fecha_carga ASC, feed_order ASC, empresa ASC) AS rn
    FROM usable WHERE numero_contrato IS NOT NULL) WHERE rn = 1
),
contracts AS (
  SELECT numero_contrato, f.fecha_venta, l.grupo, l.estado_dispositivo, f.contrato_refinanciado
  FROM contract_last l JOIN contract_first f USING (numero_contrato)
),
officers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_HASH} AS oficial_credito_hash, vendedor, oficial_credito_solicitud, oficial_credito_archivos,
           oficial_credito_contrato, oficial_credito_llamada,
           row_number() OVER (PARTITION BY {_HASH} ORDER BY fecha_carga ASC, feed_order ASC, empresa ASC,
             vendedor ASC NULLS FIRST, oficial_credito_solicitud ASC NULLS FIRST,
             oficial_credito_archivos ASC NULLS FIRST, oficial_credito_contrato ASC NULLS FIRST,
             oficial_credito_llamada ASC NULLS FIRST) AS rn
    FROM usable) WHERE rn = 1
),
detail AS (
  SELECT f.fecha_carga, f.empresa, f.numero_contrato, f.cedula, c.nombre_cliente, c.apellido_cliente,
         d.marca, d.modelo, f.imei, f.monto_por_cobrar, f.valor_en_mora, f.dias_impago, f.monto_total,
         f.valor_cuota, f.numero_cuota, f.plazo, f.clasificacion, f.estado_dias, k.fecha_venta, k.grupo,
         k.estado_dispositivo, k.contrato_refinanciado, f.distribuidor, o.vendedor,
         o.oficial_credito_solicitud, o.oficial_credito_archivos, o.oficial_credito_contrato,
         o.oficial_credito_llamada
  FROM fact f
  LEFT JOIN customers c USING (cedula)
  LEFT JOIN devices d USING (imei)
  LEFT JOIN contracts k USING (numero_contrato)
  LEFT JOIN officers o USING (oficial_credito_hash)
)"""


def _with(body: str, ctes: str = "") -> str:
    """A full query over the star CTEs, optionally with more CTEs after them."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {STAR_CTES}{more}\n{body}"


REBUILT_FACT_SQL = _with("SELECT * FROM fact")

CLASSIFICATION_SUMMARY_SQL = _with(
    """SELECT fecha_carga, empresa, clasificacion, count(*) AS contratos,
       CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS total_por_cobrar,
       CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora
FROM fact GROUP BY ALL"""
)

DAYS_STATUS_COUNTS_SQL = _with(
    "SELECT empresa, estado_dias, count(*) AS filas FROM fact GROUP BY ALL ORDER BY empresa, estado_dias"
)

CUSTOMERS_AHEAD_SQL = _with(
    """SELECT fecha_carga, empresa, cedula, count(*) AS contratos,
       CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS saldo, min(dias_impago) AS dias_max
FROM fact WHERE estado_dias = 'ADELANTADO' AND cedula IS NOT NULL GROUP BY ALL"""
)

ARREARS_RATE_SQL = _with(
    """SELECT fecha_carga, empresa,
       CASE WHEN count(*) FILTER (WHERE clasificacion <> 'EXCLUIDO') > 0
            THEN CAST(count(*) FILTER (WHERE clasificacion = 'MORA') AS DOUBLE)
                 / count(*) FILTER (WHERE clasificacion <> 'EXCLUIDO') END AS tasa_mora,
       CASE WHEN sum(monto_por_cobrar) <> 0
            THEN CAST(sum(valor_en_mora) AS DOUBLE) / CAST(sum(monto_por_cobrar) AS DOUBLE) END AS ratio_mora
FROM fact GROUP BY ALL"""
)

ARREARS_AGING_SQL = _with(
    """SELECT fecha_carga, empresa,
       CASE WHEN dias_impago <= 30 THEN '1-30' WHEN dias_impago <= 60 THEN '31-60'
            WHEN dias_impago <= 90 THEN '61-90' ELSE '>90' END AS tramo,
       count(*) AS contratos, CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS total_por_cobrar,
       CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora
FROM fact WHERE dias_impago > 0 GROUP BY ALL"""
)

DAILY_ARREARS_TREND_SQL = _with(
    """SELECT empresa, fecha_carga, contratos_mora, total_mora,
       contratos_mora - lag(contratos_mora) OVER w AS cambio_contratos,
       CAST(total_mora - lag(total_mora) OVER w AS DECIMAL(35,6)) AS cambio_mora
FROM daily WINDOW w AS (PARTITION BY empresa ORDER BY fecha_carga)""",
    """daily AS (
  SELECT empresa, fecha_carga, count(*) FILTER (WHERE clasificacion = 'MORA') AS contratos_mora,
         CAST(coalesce(sum(valor_en_mora) FILTER (WHERE clasificacion = 'MORA'), 0) AS DECIMAL(34,6)) AS total_mora
  FROM fact GROUP BY ALL)""",
)

CONTRACT_HISTORY_SQL = _with(
    """SELECT fecha_carga, empresa, numero_contrato, clasificacion, monto_por_cobrar,
       lag(fecha_carga) OVER w AS fecha_anterior, lag(clasificacion) OVER w AS clasificacion_anterior,
       lag(monto_por_cobrar) OVER w AS por_cobrar_anterior
FROM fact WINDOW w AS (PARTITION BY empresa, numero_contrato ORDER BY fecha_carga)"""
)

CLASS_TRANSITIONS_SQL = _with(
    """SELECT fecha_carga, empresa, coalesce(prev, 'NUEVO') AS clase_anterior, clasificacion, count(*) AS contratos
FROM (SELECT fecha_carga, empresa, clasificacion,
             lag(clasificacion) OVER (PARTITION BY empresa, numero_contrato ORDER BY fecha_carga) AS prev
      FROM fact) GROUP BY ALL"""
)

CUSTOMER_EXPOSURE_SQL = _with(
    """SELECT cedula, count(*) AS contratos, count(DISTINCT empresa) AS empresas,
       CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS total_por_cobrar,
       CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora,
       CASE max(CASE clasificacion WHEN 'MORA' THEN 3 WHEN 'PREVENTIVA' THEN 2 ELSE 1 END)
         WHEN 3 THEN 'MORA' WHEN 2 THEN 'PREVENTIVA' ELSE 'EXCLUIDO' END AS peor_clase
FROM fact f
WHERE cedula IS NOT NULL
  AND fecha_carga = (SELECT max(fecha_carga) FROM fact g WHERE g.empresa = f.empresa)
GROUP BY cedula"""
)

CONTRACT_DETAIL_VIEW_SQL = _with("SELECT * FROM detail")

CONTRACTS_BY_DISTRIBUTOR_SQL = _with(
    """SELECT distribuidor, count(*) AS contratos FROM detail WHERE distribuidor IS NOT NULL
GROUP BY ALL ORDER BY contratos DESC, distribuidor"""
)

CONTRACTS_BY_OFFICER_SQL = _with(
    """SELECT vendedor, oficial_credito_solicitud, oficial_credito_contrato, count(*) AS contratos
FROM detail GROUP BY ALL
ORDER BY contratos DESC, vendedor NULLS FIRST, oficial_credito_solicitud NULLS FIRST,
         oficial_credito_contrato NULLS FIRST"""
)

TOP_COLLECTORS_SQL = _with(
    """SELECT * FROM (
  SELECT fecha_carga, empresa,
         CAST(row_number() OVER (PARTITION BY fecha_carga, empresa ORDER BY total_mora DESC, nombre) AS INTEGER) AS puesto,
         nombre, total_mora, contratos
  FROM (SELECT fecha_carga, empresa, distribuidor AS nombre,
               CAST(coalesce(sum(valor_en_mora), 0) AS DECIMAL(34,6)) AS total_mora, count(*) AS contratos
        FROM detail WHERE distribuidor IS NOT NULL GROUP BY ALL))
WHERE puesto <= 10"""
)

DETAIL_SAMPLE_SQL = _with("SELECT * FROM detail ORDER BY fecha_carga, empresa, numero_contrato LIMIT 100")

MASKED_DETAIL_SQL = _with(
    """SELECT * REPLACE (
  repeat('X', greatest(length(cedula) - 3, 0)) || substr(cedula, greatest(length(cedula) - 3, 0) + 1) AS cedula,
  substr(nombre_cliente, 1, 1) || regexp_replace(substr(nombre_cliente, 2), '[^ ]', '*', 'g') AS nombre_cliente,
  substr(apellido_cliente, 1, 1) || regexp_replace(substr(apellido_cliente, 2), '[^ ]', '*', 'g') AS apellido_cliente,
  repeat('*', greatest(length(imei) - 4, 0)) || substr(imei, greatest(length(imei) - 4, 0) + 1) AS imei)
FROM detail"""
)

DIMENSION_SIZES_SQL = _with(
    """SELECT 'empresa' AS dimension, count(DISTINCT empresa) AS miembros FROM usable
UNION ALL SELECT 'cliente', count(*) FROM customers
UNION ALL SELECT 'dispositivo', count(*) FROM devices
UNION ALL SELECT 'contrato', count(*) FROM contracts
UNION ALL SELECT 'distribuidor', count(DISTINCT distribuidor) FROM usable
UNION ALL SELECT 'oficial_credito', count(*) FROM officers"""
)

OFFICER_LOOKUP_SQL = _with(
    """SELECT fecha_carga, empresa, numero_contrato, oficial_credito_hash, o.vendedor, o.oficial_credito_solicitud,
       o.oficial_credito_archivos, o.oficial_credito_contrato, o.oficial_credito_llamada
FROM fact LEFT JOIN officers o USING (oficial_credito_hash)"""
)

CHECK_REQUIRED_COLUMNS_SQL = _with(
    """SELECT 'staging' AS tabla, 'fecha_carga' AS columna, count(*) FILTER (WHERE fecha_carga IS NULL) AS nulos FROM staged_reports
UNION ALL SELECT 'staging', 'empresa', count(*) FILTER (WHERE empresa IS NULL) FROM staged_reports
UNION ALL SELECT 'staging', 'numero_contrato', count(*) FILTER (WHERE numero_contrato IS NULL) FROM staged_reports
UNION ALL SELECT 'fact', 'fecha_carga', count(*) FILTER (WHERE fecha_carga IS NULL) FROM fact
UNION ALL SELECT 'fact', 'numero_contrato', count(*) FILTER (WHERE numero_contrato IS NULL) FROM fact
UNION ALL SELECT 'fact', 'clasificacion', count(*) FILTER (WHERE clasificacion IS NULL) FROM fact
UNION ALL SELECT 'fact', 'estado_dias', count(*) FILTER (WHERE estado_dias IS NULL) FROM fact"""
)

ARREARS_STREAKS_SQL = _with(
    """SELECT empresa, numero_contrato, min(fecha_carga) AS inicio, max(fecha_carga) AS fin, count(*) AS snapshots,
       max(valor_en_mora) AS mora_max
FROM islands GROUP BY empresa, numero_contrato, island""",
    """seqs AS (
  SELECT empresa, fecha_carga, row_number() OVER (PARTITION BY empresa ORDER BY fecha_carga) AS seq
  FROM (SELECT DISTINCT empresa, fecha_carga FROM fact)),
islands AS (
  SELECT f.*, s.seq - row_number() OVER (PARTITION BY f.empresa, numero_contrato ORDER BY s.seq) AS island
  FROM fact f JOIN seqs s USING (empresa, fecha_carga) WHERE clasificacion = 'MORA')""",
)

CLASS_DISTRIBUTION_SQL = _with(
    """SELECT fecha_carga, empresa, clasificacion, count(*) AS contratos,
       CAST(sum(monto_por_cobrar) AS DECIMAL(34,6)) AS total_por_cobrar,
       CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora
FROM fact GROUP BY ALL ORDER BY empresa, clasificacion, fecha_carga"""
)
