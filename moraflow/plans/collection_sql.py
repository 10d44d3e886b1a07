"""Reference SQL (DuckDB dialect) for the collection reports, written independently of
the DataFrame code as a test of it."""

from __future__ import annotations

from moraflow.plans.reports_sql import STAR_CTES

_LATEST = """latest AS (
  SELECT * FROM fact f WHERE fecha_carga = (SELECT max(fecha_carga) FROM fact g WHERE g.empresa = f.empresa)
)"""

COLLECTION_CALL_LIST_SQL = f"""
WITH {STAR_CTES},
{_LATEST},
named AS (SELECT *, CASE WHEN lower(trim(cedula)) NOT IN ('', 'null') THEN cedula END AS id FROM fact),
overdue AS (
  SELECT coalesce(
      CASE WHEN lower(trim(l.cedula)) NOT IN ('', 'null') THEN l.cedula END,
      (SELECT arg_max(n.id, n.fecha_carga) FROM named n
       WHERE n.empresa = l.empresa AND n.numero_contrato = l.numero_contrato AND n.fecha_carga < l.fecha_carga AND n.id IS NOT NULL)
    ) AS id, l.valor_en_mora, l.dias_impago
  FROM latest l WHERE l.clasificacion = 'MORA'
),
debts AS (
  SELECT id, count(*) AS contratos, CAST(sum(valor_en_mora) AS DECIMAL(34,6)) AS total_mora, max(dias_impago) AS dias_max
  FROM overdue GROUP BY id
),
reported AS (
  SELECT cedula, fecha_carga, regexp_replace(unnest([telefono_1, telefono_2, telefono_final, telefono_ref]), '[^0-9]', '', 'g') AS telefono
  FROM staged_reports
),
numbers AS (SELECT cedula, telefono, max(fecha_carga) AS visto FROM reported WHERE length(telefono) >= 7 GROUP BY ALL),
phones AS (SELECT cedula, list(telefono ORDER BY visto DESC, telefono) AS telefonos FROM numbers GROUP BY cedula)
SELECT d.id AS cedula, c.nombre_cliente, c.apellido_cliente, d.contratos, d.total_mora, d.dias_max, coalesce(p.telefonos, []) AS telefonos
FROM debts d LEFT JOIN customers c ON c.cedula = d.id LEFT JOIN phones p ON p.cedula = d.id
"""

INSTALMENT_FORECAST_SQL = f"""
WITH {STAR_CTES},
{_LATEST},
owed AS (
  SELECT empresa, numero_contrato, fecha_carga, monto_por_cobrar AS saldo, valor_cuota AS cuota,
    CASE WHEN valor_cuota > 0 THEN CASE upper(regexp_extract(plazo, '(\\S+)\\s*$', 1))
      WHEN 'SEMANA' THEN 'S' WHEN 'SEMANAS' THEN 'S' WHEN 'QUINCENA' THEN 'Q' WHEN 'QUINCENAS' THEN 'Q'
      WHEN 'MES' THEN 'M' WHEN 'MESES' THEN 'M' END END AS unidad
  FROM latest WHERE monto_por_cobrar > 0
),
numbered AS (SELECT *, unnest(range(1, CAST(ceil(saldo / cuota) AS BIGINT) + 2)) AS n FROM owed WHERE unidad IS NOT NULL),
payments AS (
  SELECT empresa, numero_contrato, fecha_carga, least(cuota, saldo - (n - 1) * cuota) AS pago,
    CAST(date_trunc('month', CASE unidad WHEN 'S' THEN fecha_carga + to_days(CAST(7 * n AS INTEGER))
      WHEN 'Q' THEN fecha_carga + to_days(CAST(15 * n AS INTEGER)) ELSE fecha_carga + to_months(CAST(n AS INTEGER)) END) AS DATE) AS mes
  FROM numbered WHERE saldo > (n - 1) * cuota
),
grouped AS (
  SELECT empresa, numero_contrato, pago, mes < date_trunc('month', fecha_carga) + INTERVAL 6 MONTH AS pronto, mes FROM payments
)
SELECT empresa, CASE WHEN pronto THEN 'mes' ELSE 'despues' END AS grupo, CASE WHEN pronto THEN mes END AS mes,
  count(DISTINCT numero_contrato) AS contratos, CAST(sum(pago) AS DECIMAL(38,6)) AS esperado
FROM grouped GROUP BY 1, 2, 3
UNION ALL
SELECT empresa, 'sin_plan', NULL, count(*), CAST(sum(saldo) AS DECIMAL(38,6)) FROM owed WHERE unidad IS NULL GROUP BY empresa
"""
