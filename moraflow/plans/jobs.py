"""Job functions: each takes a SparkSession and the folder holding the
warehouse tables (``staged_reports``, ``feed_settings``, ``inbox_files``,
``loaded_files``, ``job_runs``) and returns the job's result DataFrame.

Jobs that write (rebuilds, loads, layouts) write below a fresh folder of
the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.config import fresh_dir
from moraflow.functions.keys import officer_hash
from moraflow.functions.masking import mask_all_but_last, mask_name
from moraflow.functions.rules import classify_arrears, days_status
from moraflow.operators import dimensions as D
from moraflow.operators.dedupe import first_row_per_key as pick_first_row
from moraflow.operators.slices import LOAD_ORDER, SLICE, slice_filter as select_slice, with_feed_order
from moraflow.functions.headers import canonical_names
from moraflow.plans import archive as A
from moraflow.plans import calendar as C
from moraflow.plans import collection as K
from moraflow.plans import history as H
from moraflow.plans import ingest as I
from moraflow.plans import meta as M
from moraflow.plans import pipeline as P
from moraflow.plans import quality as Q
from moraflow.plans import reports as R
from moraflow.plans.links import linked_customers as link_customers
from moraflow.plans.load import load_slices, merged_dimensions, natural_fact
from moraflow.plans.model import DerivedStar
from moraflow.plans.warehouse import MONTH, Warehouse
from moraflow.sources import inbox as X
from moraflow.sources import tables as T

log = logging.getLogger(__name__)


def derived_star(spark: SparkSession, tables_dir: str) -> DerivedStar:
    return DerivedStar(T.staged_reports(spark, tables_dir), T.feed_settings(spark, tables_dir))


# -- labels and keys over staging ---------------------------------------------


def classify_arrears_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with its arrears class."""
    st = T.staged_reports(spark, tables_dir)
    return st.select(
        "fecha_carga",
        "empresa",
        "numero_contrato",
        "monto_por_cobrar",
        "valor_en_mora",
        classify_arrears(F.col("monto_por_cobrar"), F.col("valor_en_mora")).alias("clasificacion"),
    )


def days_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with its days-unpaid status."""
    st = T.staged_reports(spark, tables_dir)
    return st.select(
        "fecha_carga", "empresa", "numero_contrato", "dias_impago", days_status(F.col("dias_impago")).alias("estado_dias")
    )


def composite_key_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct officer tuple with its hash key."""
    st = T.staged_reports(spark, tables_dir)
    return st.select(*S.OFFICER_COLUMNS).distinct().withColumn("oficial_credito_hash", officer_hash())


def first_row_per_key(spark: SparkSession, tables_dir: str, k: str = "cedula") -> DataFrame:
    """One staged row per (slice, k): the lowest contract number."""
    if k not in ("cedula", "imei", "numero_contrato"):
        raise ValueError("k must be cedula, imei or numero_contrato")
    picked = pick_first_row(T.staged_reports(spark, tables_dir), k)
    return picked.select(
        "fecha_carga", "empresa", F.col(k).alias("clave"), "numero_contrato", "cedula", "imei", "nombre_cliente", "marca", "grupo"
    )


def _latest_slice(spark: SparkSession, tables_dir: str) -> tuple[str, dt.date]:
    """The last staged slice in load order (one row reaches the driver)."""
    st = with_feed_order(T.staged_reports(spark, tables_dir).select(*SLICE).distinct(), T.feed_settings(spark, tables_dir))
    row = st.orderBy(*[F.col(c).desc() for c in LOAD_ORDER]).select(*SLICE).first()
    return row["empresa"], row["fecha_carga"]


def slice_filter(spark: SparkSession, tables_dir: str, empresa: str | None = None, fecha_carga=None) -> DataFrame:
    """All staged rows of one slice (by default the latest in load order)."""
    if empresa is None or fecha_carga is None:
        empresa, fecha_carga = _latest_slice(spark, tables_dir)
    return select_slice(T.staged_reports(spark, tables_dir), empresa, fecha_carga)


def non_null_key_filter(spark: SparkSession, tables_dir: str, k: str = "cedula") -> DataFrame:
    """Staged rows whose natural key is present ('' counts as present)."""
    if k not in ("cedula", "imei", "numero_contrato", "distribuidor"):
        raise ValueError("k must be cedula, imei, numero_contrato or distribuidor")
    st = T.staged_reports(spark, tables_dir)
    return st.where(F.col(k).isNotNull()).select("fecha_carga", "empresa", "numero_contrato", F.col(k).alias("clave"))


def staged_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.staged_reports(spark, tables_dir).select("empresa", "fecha_carga").distinct()


def type_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.type_sale_date(T.staged_reports(spark, tables_dir))


# -- quality ------------------------------------------------------------------


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feed_profile(T.staged_reports(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique_keys(T.staged_reports(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = derived_star(spark, tables_dir)
    return Q.check_required_columns(star.staging, star.fact)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan keys of the rebuilt star (empty for a correct star)."""
    wh = _rebuilt(spark, tables_dir)
    return Q.check_foreign_keys(wh.read_fact(), wh.read_dims())


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_distinct_customers(T.staged_reports(spark, tables_dir))


def approx_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_days_quantiles(T.staged_reports(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dim_date(T.staged_reports(spark, tables_dir))


# -- reports over the fact ----------------------------------------------------


def classification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts, receivable and overdue money per date, lender and class."""
    return R.classification_summary(derived_star(spark, tables_dir).fact)


def class_distribution(spark: SparkSession, tables_dir: str, fecha=None) -> DataFrame:
    return R.class_distribution(classification_summary(spark, tables_dir), fecha)


def days_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.days_status_counts(derived_star(spark, tables_dir).fact)


def customers_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customers_ahead(derived_star(spark, tables_dir).fact)


def arrears_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrears_rate(derived_star(spark, tables_dir).fact)


def arrears_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrears_aging(derived_star(spark, tables_dir).fact)


def daily_arrears_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_arrears_trend(derived_star(spark, tables_dir).fact)


def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.contract_history(derived_star(spark, tables_dir).fact)


def class_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.class_transitions(contract_history(spark, tables_dir))


def arrears_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrears_streaks(derived_star(spark, tables_dir).fact)


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_exposure(derived_star(spark, tables_dir).fact)


# -- the detail view and its reports ------------------------------------------


def contract_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contract snapshot with current dimension attributes."""
    return derived_star(spark, tables_dir).detail


def detail_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of the detail view.  Its fact rows are picked first, so that
    only their dimension members are looked up."""
    star = derived_star(spark, tables_dir)
    return R.ordered_detail(star.detail_of_few(R.first_rows(star.fact)))


def masked_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail view with national ID, names and IMEI masked."""
    return contract_detail_view(spark, tables_dir).withColumns(
        {
            "cedula": mask_all_but_last(F.col("cedula"), 3, "X"),
            "nombre_cliente": mask_name(F.col("nombre_cliente")),
            "apellido_cliente": mask_name(F.col("apellido_cliente")),
            "imei": mask_all_but_last(F.col("imei"), 4, "*"),
        }
    )


def contracts_by_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.contracts_by_distributor(derived_star(spark, tables_dir).fact)


def contracts_by_officer(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = derived_star(spark, tables_dir)
    return R.contracts_by_officer(star.fact, star.members("oficial_credito"))


def top_collectors(spark: SparkSession, tables_dir: str, k: int = 10, por: str = "distribuidor") -> DataFrame:
    """The distributors (or salespeople, ``por="vendedor"``) with most overdue money."""
    star = derived_star(spark, tables_dir)
    rows = star.fact
    if por == "vendedor":
        rows = rows.join(star.members("oficial_credito").select("oficial_credito_hash", "vendedor"), "oficial_credito_hash", "left")
    return R.top_collectors(rows, k, por)


def dimension_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dimension_sizes(derived_star(spark, tables_dir).all_members())


def officer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row's officer set resolved through the hash equality."""
    star = derived_star(spark, tables_dir)
    officers = star.members("oficial_credito")
    return star.fact.select("fecha_carga", "empresa", "numero_contrato", "oficial_credito_hash").join(
        officers, "oficial_credito_hash", "left"
    ).select("fecha_carga", "empresa", "numero_contrato", "oficial_credito_hash", *S.OFFICER_COLUMNS)


def dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the customer and contract attributes that it changed."""
    return H.dimension_changes(derived_star(spark, tables_dir).ordered)


def overdue_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lender's overdue money from snapshot to snapshot, by cause."""
    return H.overdue_roll_forward(derived_star(spark, tables_dir).fact)


def vintage_arrears(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrears by month of sale as contracts age."""
    star = derived_star(spark, tables_dir)
    return H.vintage_arrears(star.fact, star.members("contrato"))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers with devices or phone numbers in common."""
    return link_customers(T.staged_reports(spark, tables_dir))


def collection_call_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in arrears at any lender, what they owe and how to reach them."""
    star = derived_star(spark, tables_dir)
    return K.collection_call_list(star.fact, star.members("cliente"), star.staging)


def instalment_forecast(spark: SparkSession, tables_dir: str, meses: int = 6) -> DataFrame:
    """Each lender's instalment income of the next ``meses`` calendar months."""
    return K.instalment_forecast(derived_star(spark, tables_dir).fact, meses)


def payer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """All customers in ``k`` segments of similar payment behaviour."""
    return K.payer_segments(derived_star(spark, tables_dir).fact, k)


# -- the keyed star -----------------------------------------------------------


def _rebuilt(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Rebuild the star from staging into a fresh warehouse folder."""
    wh = Warehouse(spark, fresh_dir(spark, "rebuild"))
    outcome = load_slices(wh, T.staged_reports(spark, tables_dir), T.feed_settings(spark, tables_dir))
    skipped = outcome.deliveries.where(F.col("status") == S.FAILED).count()
    if skipped:
        log.warning("%d slices cannot load into the star", skipped)
    return wh


def rebuild_star_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact a rebuild defines, in natural-key form, without writing."""
    return derived_star(spark, tables_dir).fact


def rebuild_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all dimensions and the fact from staging alone; returns the
    written fact with its natural keys."""
    return natural_fact(_rebuilt(spark, tables_dir))


def fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored 20-column snapshot fact of a rebuild."""
    return _rebuilt(spark, tables_dir).read_fact()


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = next(s for s in D.ALL if s.name == name)
    return _rebuilt(spark, tables_dir).read_dims()[name].select(*D.dimension_columns(spec))


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "empresa")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "cliente")


def dim_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dispositivo")


def dim_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "contrato")


def dim_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "distribuidor")


def dim_credit_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "oficial_credito")


def _midpoint_date(staging: DataFrame) -> dt.date:
    row = staging.agg(F.min("fecha_carga").alias("lo"), F.max("fecha_carga").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def surrogate_keys(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Keys after a load up to ``cut`` and after a second load of the rest:
    existing keys never move."""
    staging = T.staged_reports(spark, tables_dir)
    feeds = T.feed_settings(spark, tables_dir)
    cut = _midpoint_date(staging) if cut is None else dt.date.fromisoformat(str(cut))
    wh = Warehouse(spark, fresh_dir(spark, "surrogate-keys"))
    load_slices(wh, staging.where(F.col("fecha_carga") <= F.lit(cut)), feeds)
    before = wh.read_dims()
    load_slices(wh, staging.where(F.col("fecha_carga") > F.lit(cut)), feeds)
    after = wh.read_dims()
    out = None
    for spec in D.ALL:
        nk, k = spec.natural_key, spec.key_col
        a = after[spec.name].select(F.col(nk).alias("clave_natural"), F.col(k).alias("key_despues"))
        b = (before or {}).get(spec.name)
        b = b.select(F.col(nk).alias("clave_natural"), F.col(k).alias("key_antes")) if b is not None else None
        rows = a.join(b, "clave_natural", "left") if b is not None else a.withColumn("key_antes", F.lit(None).cast("long"))
        rows = rows.select(F.lit(spec.name).alias("dimension"), "clave_natural", "key_antes", "key_despues")
        out = rows if out is None else out.unionByName(rows)
    return out


def _feed_rank(feeds: DataFrame, empresa: str) -> int:
    row = feeds.where(F.col("empresa") == empresa).select("orden").first()
    return 2**31 - 1 if row is None or row["orden"] is None else row["orden"]


def load_star(spark: SparkSession, tables_dir: str, empresa: str | None = None, fecha_carga=None) -> DataFrame:
    """Load one slice after every earlier usable slice; returns the slice's
    fact rows (none when the slice is unusable)."""
    staging = T.staged_reports(spark, tables_dir)
    feeds = T.feed_settings(spark, tables_dir)
    if empresa is None or fecha_carga is None:
        empresa, fecha_carga = _latest_slice(spark, tables_dir)
    fecha = dt.date.fromisoformat(str(fecha_carga))
    ordered = with_feed_order(staging, feeds)
    rank = _feed_rank(feeds, empresa)
    target = (F.col("fecha_carga") == F.lit(fecha)) & (F.col("empresa") == F.lit(empresa))
    earlier = (F.col("fecha_carga") < F.lit(fecha)) | (
        (F.col("fecha_carga") == F.lit(fecha))
        & (F.struct("_feed_order", "empresa") < F.struct(F.lit(rank).alias("_feed_order"), F.lit(empresa).alias("empresa")))
    )
    wh = Warehouse(spark, fresh_dir(spark, "load-star"))
    load_slices(wh, ordered.where(earlier).select(*S.STAGING_COLUMNS), feeds)
    slice_df = spark.createDataFrame([(empresa, fecha)], "empresa string, fecha_carga date")
    load_slices(wh, staging.where(target), feeds, deliveries=slice_df)
    return natural_fact(wh).where(target)


def _overwrite_params(spark: SparkSession, tables_dir: str, empresa, source, target):
    staging = T.staged_reports(spark, tables_dir)
    if empresa is None or source is None or target is None:
        empresa, source = _latest_slice(spark, tables_dir)
        prev = (
            staging.where((F.col("empresa") == empresa) & (F.col("fecha_carga") < F.lit(source)))
            .agg(F.max("fecha_carga").alias("d"))
            .first()["d"]
        )
        target = prev or source
    return empresa, dt.date.fromisoformat(str(source)), dt.date.fromisoformat(str(target))


def staging_slice_overwrite(
    spark: SparkSession, tables_dir: str, empresa: str | None = None, fuente=None, destino=None
) -> DataFrame:
    """Replace staging slice (empresa, destino) with the rows of slice
    (empresa, fuente) restamped as destino; every other slice stays."""
    empresa, fuente, destino = _overwrite_params(spark, tables_dir, empresa, fuente, destino)
    staging = T.staged_reports(spark, tables_dir)
    wh = Warehouse(spark, fresh_dir(spark, "staging-overwrite"))
    wh.write_staging(staging)
    stand_in = select_slice(staging, empresa, fuente).withColumn("fecha_carga", F.lit(destino))
    stand_in = wh.materialize(stand_in, "stand-in")
    wh.replace_staging_slices(stand_in, [] if stand_in.limit(1).count() else [(empresa, destino)])
    return wh.read_staging()


def fact_slice_overwrite(
    spark: SparkSession, tables_dir: str, empresa: str | None = None, fuente=None, destino=None
) -> DataFrame:
    """Replace fact slice (empresa, destino) of the rebuilt star with the
    restamped rows of staging slice (empresa, fuente), when usable."""
    empresa, fuente, destino = _overwrite_params(spark, tables_dir, empresa, fuente, destino)
    staging = T.staged_reports(spark, tables_dir)
    wh = _rebuilt(spark, tables_dir)
    stand_in = select_slice(staging, empresa, fuente).withColumn("fecha_carga", F.lit(destino))
    slice_df = spark.createDataFrame([(empresa, destino)], "empresa string, fecha_carga date")
    load_slices(wh, stand_in, T.feed_settings(spark, tables_dir), deliveries=slice_df)
    return natural_fact(wh)


def monthly_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging, and the fact built from it, partitioned by month, date
    and lender, and list staging's non-empty partitions with their row counts."""
    wh = Warehouse(spark, fresh_dir(spark, "layout"))
    wh.write_staging(T.staged_reports(spark, tables_dir))
    load_slices(wh, wh.read_staging(), T.feed_settings(spark, tables_dir))
    parts = (
        spark.read.schema("mes string, fecha_carga date, empresa string, numero_contrato string")
        .option("basePath", wh.staging_path)
        .parquet(wh.staging_path)
    )
    return parts.groupBy(MONTH, "fecha_carga", "empresa").agg(F.count(F.lit(1)).alias("filas"))


def archive_old_months(spark: SparkSession, tables_dir: str, desde="2026-06-01") -> DataFrame:
    """Archive the months before that of ``desde`` and report where all rows are."""
    wh = Warehouse(spark, fresh_dir(spark, "archive"))
    wh.write_staging(T.staged_reports(spark, tables_dir))
    load_slices(wh, wh.read_staging(), T.feed_settings(spark, tables_dir))
    A.archive_months(wh, dt.date.fromisoformat(str(desde)))
    return A.whereabouts(wh)


# -- run log and ledger -------------------------------------------------------


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.run_history(T.job_runs(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.recent_runs(T.job_runs(spark, tables_dir))


def processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.processed_files(T.loaded_files(spark, tables_dir))


def missing_deliveries(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    return C.missing_deliveries(T.feed_settings(spark, tables_dir), T.loaded_files(spark, tables_dir), desde, hasta)


def ledger_staging_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ledger_staging_consistency(T.loaded_files(spark, tables_dir), T.staged_reports(spark, tables_dir))


def slice_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every replacement of a staging slice by the shared loader."""
    return H.slice_revisions(T.run_events(spark, tables_dir))


# -- the inbox ----------------------------------------------------------------


def _today(today) -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() if today is None else dt.date.fromisoformat(str(today))


def _inbox(spark: SparkSession, tables_dir: str):
    return T.inbox_files(spark, tables_dir), T.feed_settings(spark, tables_dir)


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report files of each feed's inbox folder, in feed order then path."""
    return X.file_manifest(*_inbox(spark, tables_dir))


def snapshot_date_from_name(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    files = X.with_snapshot_date(X.manifest(*_inbox(spark, tables_dir)), _today(today))
    return files.select("path", "nombre_archivo", "fecha_carga", "fecha_valida")


def file_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.fingerprint(T.inbox_files(spark, tables_dir))


def _deliveries(spark: SparkSession, tables_dir: str, today=None) -> I.Deliveries:
    return I.deliveries(*_inbox(spark, tables_dir), _today(today))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable report file, fields as text."""
    return _deliveries(spark, tables_dir).records.readable()


def source_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deliveries(spark, tables_dir).files.where("ok").select("path", "filas")


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw header field with its canonical staging name."""
    raw = (
        _deliveries(spark, tables_dir)
        .files.where("ok")
        .select(F.explode("raw_header").alias("raw_header"))
        .distinct()
    )
    return raw.select("raw_header", F.element_at(canonical_names(F.array("raw_header")), 1).alias("columna"))


def dedupe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _deliveries(spark, tables_dir).files.where("ok")
    return d.select("path", "colision", F.posexplode("columnas").alias("pos", "columna")).select(
        "path", (F.col("pos") + 1).cast("int").alias("posicion"), "columna", "colision"
    )


def contract_profile_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, missing and unknown columns and changes of layout."""
    sources = {"inbox": _inbox(spark, tables_dir), "archivo": (T.archived_files(spark, tables_dir), T.archived_feeds(spark, tables_dir))}
    parsed = None
    for origin, (files, feeds) in sources.items():
        part = I.deliveries(files, feeds, None, csv_only=False).files.withColumn("origen", F.lit(origin))
        parsed = part if parsed is None else parsed.unionByName(part)
    return H.contract_profile(parsed)


def conform_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.conformed(_deliveries(spark, tables_dir)).select("path", "record_no", *S.REPORT_COLUMNS)


def stamp_snapshot(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    c = I.conformed(_deliveries(spark, tables_dir, today))
    return c.where(F.col("fecha_valida")).select("path", "record_no", "empresa", "fecha_carga")


def type_locale_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = I.typed(_deliveries(spark, tables_dir))
    return t.select("path", "record_no", *S.AMOUNT_COLUMNS, "valido")


def lenient_rule_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from moraflow.operators.conform import lenient_labels

    return lenient_labels(I.conformed(_deliveries(spark, tables_dir)))


def unprocessed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = X.manifest(*_inbox(spark, tables_dir)).withColumn("hash_archivo", F.sha2(F.col("content"), 256))
    return X.unprocessed(files, T.loaded_files(spark, tables_dir)).select("empresa", "path", "nombre_archivo", "hash_archivo")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = X.manifest(*_inbox(spark, tables_dir)).withColumn("hash_archivo", F.sha2(F.col("content"), 256))
    return X.duplicate_deliveries(files, T.loaded_files(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str, horas: float = 36) -> DataFrame:
    return X.late_deliveries(X.manifest(*_inbox(spark, tables_dir)), horas)


# -- load pipelines -----------------------------------------------------------


def _pipeline(spark: SparkSession, tables_dir: str, star: bool = True, ledger: bool = True) -> Warehouse:
    """A fresh warehouse adopting the given staging history, run log and, with
    ``ledger``, the ledger.  The given tables hold no star; ``star`` first builds
    it from the staging history, so that new deliveries are merged into it."""
    return P.new_warehouse(
        spark,
        fresh_dir(spark, "warehouse"),
        T.staged_reports(spark, tables_dir),
        T.feed_settings(spark, tables_dir),
        T.loaded_files(spark, tables_dir) if ledger else spark.createDataFrame([], S.LEDGER_SCHEMA),
        T.job_runs(spark, tables_dir),
        star,
    )


def daily_load(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """Load every pending inbox report into staging and the star; one row
    per candidate file with its status and counts."""
    wh = _pipeline(spark, tables_dir)
    return P.load_deliveries(wh, T.inbox_files(spark, tables_dir), T.feed_settings(spark, tables_dir), _today(today)).outcome


def _first_candidate(spark: SparkSession, tables_dir: str) -> str:
    files = X.manifest(*_inbox(spark, tables_dir))
    return files.orderBy("orden", "path").select("path").first()["path"]


def process_delivery(spark: SparkSession, tables_dir: str, path: str | None = None, today=None) -> DataFrame:
    """Process one inbox file end to end; one outcome row."""
    path = _first_candidate(spark, tables_dir) if path is None else path
    wh = _pipeline(spark, tables_dir)
    inbox = T.inbox_files(spark, tables_dir).where(F.col("path") == F.lit(path))
    return P.load_deliveries(wh, inbox, T.feed_settings(spark, tables_dir), _today(today)).outcome


def onboard_lenders(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """Load the archive of new lenders into the existing star; returns every dimension
    member with its attributes, and whether it was there before."""
    wh = _pipeline(spark, tables_dir, ledger=False)
    before = wh.read_dims()
    P.load_deliveries(wh, T.archived_files(spark, tables_dir), T.archived_feeds(spark, tables_dir), _today(today))
    members = None
    for spec in D.ALL:
        known = before[spec.name].select(spec.natural_key, F.lit(True).alias("_known"))
        attributes = [F.col(c).cast("string") for c in D.dimension_columns(spec)[2:]]
        part = (
            wh.read_dims()[spec.name]
            .join(known, spec.natural_key, "left")
            .select(
                F.lit("oficiales" if spec is D.OFFICERS else spec.name).alias("dimension"),
                F.col(spec.natural_key).alias("clave"),
                (F.array(*attributes) if attributes else F.array().cast("array<string>")).alias("atributos"),
                F.col("_known").isNotNull().alias("existente"),
            )
        )
        members = part if members is None else members.unionByName(part)
    return members


def stage_deliveries(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """Stage every pending delivery and return the whole staging table."""
    wh = _pipeline(spark, tables_dir, star=False)
    P.load_deliveries(wh, T.inbox_files(spark, tables_dir), T.feed_settings(spark, tables_dir), _today(today), load_star=False)
    return wh.read_staging()


def file_ledger(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """The ledger after a daily load."""
    wh = _pipeline(spark, tables_dir)
    P.load_deliveries(wh, T.inbox_files(spark, tables_dir), T.feed_settings(spark, tables_dir), _today(today))
    return P.ledger_of(wh).rows()


def run_audit(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """The run log after a daily load."""
    wh = _pipeline(spark, tables_dir)
    P.load_deliveries(wh, T.inbox_files(spark, tables_dir), T.feed_settings(spark, tables_dir), _today(today))
    return P.run_log_of(wh).runs()


# -- streams ------------------------------------------------------------------


def _as_stream_path(tables_dir: str, name: str) -> str:
    """A file-stream path for a warehouse table: the folder itself, or a
    glob naming the single Parquet file (the stream source lists folders)."""
    path = T.table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def staging_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running classification totals over staging read as a stream; the
    final state once the table is drained."""
    from moraflow.streaming import aggregates as SA

    root = fresh_dir(spark, "staging-summary-stream")
    stream = SA.read_stream(spark, _as_stream_path(tables_dir, "staged_reports"), S.STAGING_SCHEMA)
    SA.run_to_table(spark, SA.staging_summary(stream), f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def run_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempt status per lender and date, from the run log read as
    a stream; the final state once the log is drained."""
    from moraflow.streaming import aggregates as SA

    root = fresh_dir(spark, "run-monitor-stream")
    stream = SA.read_stream(spark, _as_stream_path(tables_dir, "job_runs"), S.RUN_SCHEMA)
    SA.run_to_table(spark, SA.run_monitor(stream), f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def inbox_stream(spark: SparkSession, tables_dir: str, today=None) -> DataFrame:
    """The inbox drained as a restartable stream into a warehouse adopting
    the given staging, ledger and run log; one row per candidate file."""
    from moraflow.streaming import inbox as SI

    wh = _pipeline(spark, tables_dir)
    stream = spark.readStream.schema(S.INBOX_SCHEMA).parquet(_as_stream_path(tables_dir, "inbox_files"))
    SI.drain_inbox(wh, stream, T.feed_settings(spark, tables_dir), _today(today), f"{wh.root}/_stream_checkpoint")
    return SI.stream_outcomes(wh)


# -- risk scoring -------------------------------------------------------------


def arrears_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current contract's estimated risk of being MORA at its next
    snapshot, from a logistic model over contract histories."""
    from moraflow.plans.risk import score_contracts

    model = score_contracts(derived_star(spark, tables_dir).fact)
    log.info("arrears risk model: held-out AUC %s, accuracy %s", model.held_out_auc, model.held_out_accuracy)
    return model.scores
