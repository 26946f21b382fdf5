from pyspark.sql import functions as F

from taquilla.plans import ingest, staging
from taquilla.sources.star import read_table


def test_run_summary_counts_every_drop_and_row(spark, sf0001):
    summary = ingest.ingest_drop_folder(spark, sf0001).first()
    report = ingest.load_report(spark, sf0001)
    loaded = report.where(F.col("estado") == "cargado")
    assert summary.archivos_procesados == loaded.count()
    assert summary.archivos_fallidos == report.where(F.col("estado") == "fallido").count()
    ids = loaded.select("id_entrega")
    wide = read_table(spark, sf0001, "ventas_crudas").join(ids, "id_entrega", "left_semi").count()
    keyed = read_table(spark, sf0001, "ventas_claves").join(ids, "id_entrega", "left_semi").count()
    natural = staging.load_natural_key_sales(spark, sf0001).count()
    assert summary.filas_cargadas == wide + keyed + natural
    assert summary.codigo_salida == (0 if summary.archivos_fallidos == 0 else 1 if summary.archivos_procesados == 0 else 2)


def test_staging_append_running_totals(spark, sf0001):
    rows = staging.staging_append_by_drop(spark, sf0001).orderBy("id_entrega").collect()
    raw = read_table(spark, sf0001, "ventas_crudas")
    per_drop = {r.id_entrega: r["count"] for r in raw.groupBy("id_entrega").count().collect()}
    total = 0
    for r in rows:
        total += per_drop[r.id_entrega]
        assert (r.filas, r.filas_total) == (per_drop[r.id_entrega], total)
    assert total == raw.count()
