"""Reference SQL (DuckDB dialect) for what changed between loads, written
independently of the DataFrame code as a test of it."""

from __future__ import annotations

from moraflow.plans.reports_sql import _SALE_DATE, _TIE_BREAK, STAR_CTES

_CUSTOMER = ["nombre_cliente", "apellido_cliente", "telefono_1", "telefono_2", "telefono_final", "telefono_ref", "direccion_cliente", "correo_cliente"]
_CONTRACT = ["grupo", "estado_dispositivo"]


def _changes(table: str, dimension: str, key: str, attributes: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT fecha_carga, empresa, '{dimension}' AS dimension, {key} AS clave, '{a}' AS atributo, antes AS valor_anterior, {a} AS valor_nuevo
FROM (SELECT *, lag({a}) OVER w AS antes, row_number() OVER w AS carga FROM {table}
      WINDOW w AS (PARTITION BY {key} ORDER BY fecha_carga, feed_order, empresa))
WHERE carga > 1 AND antes IS DISTINCT FROM {a}"""
        for a in attributes
    )


DIMENSION_CHANGES_SQL = f"""
WITH {STAR_CTES},
loaded_customers AS (
  SELECT * FROM usable WHERE cedula IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fecha_carga, empresa, cedula ORDER BY numero_contrato ASC NULLS LAST, {_TIE_BREAK}) = 1
),
loaded_contracts AS (SELECT * FROM usable WHERE numero_contrato IS NOT NULL)
{_changes("loaded_customers", "cliente", "cedula", _CUSTOMER)}
UNION ALL
{_changes("loaded_contracts", "contrato", "numero_contrato", _CONTRACT)}
"""

OVERDUE_ROLL_FORWARD_SQL = f"""
WITH {STAR_CTES},
days AS (
  SELECT empresa, fecha_carga, lag(fecha_carga) OVER (PARTITION BY empresa ORDER BY fecha_carga) AS fecha_anterior
  FROM (SELECT DISTINCT empresa, fecha_carga FROM fact)
),
balance AS (
  SELECT empresa, fecha_carga, numero_contrato, CASE WHEN clasificacion = 'MORA' THEN coalesce(valor_en_mora, 0) ELSE 0 END AS mora FROM fact
),
pairs AS (
  SELECT d.empresa, d.fecha_carga, d.fecha_anterior, a.mora AS ahora, b.mora AS antes
  FROM days d
  JOIN balance a ON a.empresa = d.empresa AND a.fecha_carga = d.fecha_carga
  LEFT JOIN balance b ON b.empresa = d.empresa AND b.fecha_carga = d.fecha_anterior AND b.numero_contrato = a.numero_contrato
  WHERE d.fecha_anterior IS NOT NULL
  UNION ALL
  SELECT d.empresa, d.fecha_carga, d.fecha_anterior, NULL, b.mora
  FROM days d
  JOIN balance b ON b.empresa = d.empresa AND b.fecha_carga = d.fecha_anterior
  WHERE NOT EXISTS (SELECT 1 FROM balance a WHERE a.empresa = d.empresa AND a.fecha_carga = d.fecha_carga AND a.numero_contrato = b.numero_contrato)
)
SELECT empresa, fecha_carga, fecha_anterior,
       coalesce(sum(antes), 0) AS saldo_inicial,
       coalesce(sum(ahora) FILTER (antes IS NULL), 0) AS entradas,
       coalesce(sum(ahora - antes) FILTER (ahora > antes), 0) AS aumentos,
       coalesce(sum(antes - ahora) FILTER (ahora < antes), 0) AS reducciones,
       coalesce(sum(antes) FILTER (ahora IS NULL), 0) AS salidas,
       coalesce(sum(ahora), 0) AS saldo_final
FROM pairs GROUP BY ALL
"""

VINTAGE_ARREARS_SQL = f"""
WITH {STAR_CTES},
sold AS (
  SELECT numero_contrato, {_SALE_DATE} AS fecha_venta FROM usable WHERE numero_contrato IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY numero_contrato ORDER BY fecha_carga, feed_order, empresa) = 1
),
last_days AS (SELECT empresa, max(fecha_carga) AS fecha_carga FROM fact GROUP BY empresa, date_trunc('month', fecha_carga))
SELECT empresa, fecha_carga, CAST(date_trunc('month', s.fecha_venta) AS DATE) AS mes_venta,
       CAST(date_diff('month', date_trunc('month', s.fecha_venta), date_trunc('month', fecha_carga)) AS INT) AS meses,
       count(*) AS contratos, count(*) FILTER (clasificacion = 'MORA') AS contratos_mora,
       count(*) FILTER (clasificacion = 'MORA') / CAST(nullif(count(*) FILTER (clasificacion <> 'EXCLUIDO'), 0) AS DOUBLE) AS tasa_mora,
       coalesce(sum(valor_en_mora) FILTER (clasificacion = 'MORA'), 0) AS total_mora
FROM fact JOIN last_days USING (empresa, fecha_carga) LEFT JOIN sold s USING (numero_contrato)
GROUP BY ALL
"""

SLICE_REVISIONS_SQL = """
WITH first_events AS (
  SELECT * FROM run_events QUALIFY row_number() OVER (PARTITION BY run_id, event ORDER BY event_id) = 1
),
runs AS (
  SELECT s.run_id, b.empresa, b.fecha_carga, b.nombre_archivo, s.event_time AS reemplazado_at, s.filas,
         EXISTS (SELECT 1 FROM first_events r WHERE r.run_id = s.run_id AND r.event = 'registered') AS en_ledger
  FROM first_events s JOIN first_events b ON b.run_id = s.run_id AND b.event = 'started'
  WHERE s.event = 'staged' AND b.empresa IS NOT NULL AND b.fecha_carga IS NOT NULL
)
SELECT run_id, empresa, fecha_carga, nombre_archivo, row_number() OVER w - 1 AS revision, reemplazado_at,
       lag(filas) OVER w AS filas_antes, filas AS filas_despues, en_ledger
FROM runs WINDOW w AS (PARTITION BY empresa, fecha_carga ORDER BY reemplazado_at, run_id)
QUALIFY row_number() OVER w > 1
"""
