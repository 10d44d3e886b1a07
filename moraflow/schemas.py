"""Column layouts and label values of the warehouse.

The staging, dimension and fact column names and the label values are the
warehouse's data contract with its BI consumers, so they stay in Spanish.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money and counts are exact decimals.  Sums widen to (34, 6).
AMOUNT = T.DecimalType(24, 6)
AMOUNT_SUM = T.DecimalType(34, 6)

# The eight numeric report fields, in staging order.
AMOUNT_COLUMNS = [
    "costo",
    "entrada",
    "monto_total",
    "monto_por_cobrar",
    "valor_en_mora",
    "valor_cuota",
    "numero_cuota",
    "dias_impago",
]

# The 32 report columns kept in staging, in staging order.
REPORT_COLUMNS = [
    "numero_contrato",
    "cedula",
    "nombre_cliente",
    "apellido_cliente",
    "distribuidor",
    "vendedor",
    "marca",
    "modelo",
    "imei",
    "fecha_venta",
    "grupo",
    "estado_dispositivo",
    "contrato_refinanciado",
    "plazo",
    "costo",
    "entrada",
    "monto_total",
    "monto_por_cobrar",
    "valor_en_mora",
    "valor_cuota",
    "numero_cuota",
    "dias_impago",
    "telefono_1",
    "telefono_2",
    "telefono_final",
    "telefono_ref",
    "direccion_cliente",
    "correo_cliente",
    "oficial_credito_solicitud",
    "oficial_credito_archivos",
    "oficial_credito_contrato",
    "oficial_credito_llamada",
]

STAGING_COLUMNS = ["fecha_carga", "empresa"] + REPORT_COLUMNS

STAGING_SCHEMA = T.StructType(
    [T.StructField("fecha_carga", T.DateType()), T.StructField("empresa", T.StringType())]
    + [
        T.StructField(c, AMOUNT if c in AMOUNT_COLUMNS else T.StringType())
        for c in REPORT_COLUMNS
    ]
)

# Salesperson plus the four credit officers: the identity of an officer set.
OFFICER_COLUMNS = [
    "vendedor",
    "oficial_credito_solicitud",
    "oficial_credito_archivos",
    "oficial_credito_contrato",
    "oficial_credito_llamada",
]

CUSTOMER_ATTRIBUTES = [
    "nombre_cliente",
    "apellido_cliente",
    "telefono_1",
    "telefono_2",
    "telefono_final",
    "telefono_ref",
    "direccion_cliente",
    "correo_cliente",
]

DEVICE_ATTRIBUTES = ["marca", "modelo"]

# Contract attributes: the first two follow the latest load, the last two
# keep the value of the first load forever.
CONTRACT_UPDATABLE = ["grupo", "estado_dispositivo"]
CONTRACT_FROZEN = ["fecha_venta", "contrato_refinanciado"]

# Arrears classes and days-unpaid states.
EXCLUDED = "EXCLUIDO"
PREVENTIVE = "PREVENTIVA"
OVERDUE = "MORA"
NO_DATA = "SIN_DATO"
AHEAD = "ADELANTADO"
CURRENT = "AL_DIA"
LATE = "EN_MORA"

# Fact columns that carry natural keys and measures (the natural-key form of
# the snapshot fact).
FACT_ROW_COLUMNS = [
    "fecha_carga",
    "empresa",
    "numero_contrato",
    "cedula",
    "imei",
    "distribuidor",
    "oficial_credito_hash",
    "monto_por_cobrar",
    "valor_en_mora",
    "dias_impago",
    "costo",
    "entrada",
    "monto_total",
    "valor_cuota",
    "numero_cuota",
    "plazo",
    "clasificacion",
    "estado_dias",
]

# The 20 stored columns of the snapshot fact.
FACT_COLUMNS = [
    "fecha_carga",
    "empresa_key",
    "cliente_key",
    "dispositivo_key",
    "contrato_key",
    "oficial_credito_key",
    "distribuidor_key",
    "numero_contrato",
    "imei",
    "monto_por_cobrar",
    "valor_en_mora",
    "dias_impago",
    "costo",
    "entrada",
    "monto_total",
    "valor_cuota",
    "numero_cuota",
    "plazo",
    "clasificacion",
    "estado_dias",
]

# The 28 columns of the flattened detail view.
DETAIL_COLUMNS = [
    "fecha_carga",
    "empresa",
    "numero_contrato",
    "cedula",
    "nombre_cliente",
    "apellido_cliente",
    "marca",
    "modelo",
    "imei",
    "monto_por_cobrar",
    "valor_en_mora",
    "dias_impago",
    "monto_total",
    "valor_cuota",
    "numero_cuota",
    "plazo",
    "clasificacion",
    "estado_dias",
    "fecha_venta",
    "grupo",
    "estado_dispositivo",
    "contrato_refinanciado",
    "distribuidor",
    "vendedor",
    "oficial_credito_solicitud",
    "oficial_credito_archivos",
    "oficial_credito_contrato",
    "oficial_credito_llamada",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("empresa", T.StringType()),
        T.StructField("inbox", T.StringType()),
        T.StructField("patron", T.StringType()),
        T.StructField("delimitador", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("orden", T.IntegerType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("empresa", T.StringType()),
        T.StructField("nombre_archivo", T.StringType()),
        T.StructField("hash_archivo", T.StringType()),
        T.StructField("fecha_carga", T.DateType()),
        T.StructField("filas", T.LongType()),
        T.StructField("procesado_at", T.TimestampType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("empresa", T.StringType()),
        T.StructField("fecha_carga", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("bytes_file", T.LongType()),
        T.StructField("error_msg", T.StringType()),
    ]
)

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Status values of a delivery.
OMITTED = "omitido"
SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"
