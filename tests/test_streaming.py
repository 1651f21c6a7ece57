import os
import uuid

from pyspark.sql import functions as F

from revsense.functions.timefmt import utc_date
from revsense.operators import messages
from revsense.plans.streams import run_enrich, run_persist
from revsense.schemas import BROKER_RECORD, PREDICTION_RECORD
from revsense.session import work_dir
from revsense.sources.messages import read_message_folder, read_outcome
from revsense.sources.versions import VersionedTables
from revsense.streaming import jobs


def table(spark, folder, name, schema):
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrich_stream_equals_batch(spark, sf01):
    got = run_enrich(spark, sf01, "raw_messages.parquet", work_dir(spark, "t-enrich"))
    accepted, _ = messages.enrich(table(spark, sf01, "raw_messages", BROKER_RECORD))
    same(got, accepted.select(*jobs.ENRICHED_COLUMNS))


def test_enrich_restart_reads_only_new_files(spark, sf01):
    raw = table(spark, sf01, "raw_messages", BROKER_RECORD)
    run = work_dir(spark, "t-restart")
    landing = f"{run}/landing"
    raw.filter("offset < 100").write.mode("append").parquet(landing)
    first = run_enrich(spark, landing, None, f"{run}/job").count()
    raw.filter("offset >= 100").write.mode("append").parquet(landing)
    second = run_enrich(spark, landing, None, f"{run}/job")
    accepted, _ = messages.enrich(raw)
    same(second, accepted.select(*jobs.ENRICHED_COLUMNS))
    assert 0 < first < second.count()
    third = run_enrich(spark, landing, None, f"{run}/job")
    assert third.count() == second.count()


def test_quarantine_holds_rejected_messages(spark, sf01):
    run = work_dir(spark, "t-quarantine")
    run_enrich(spark, sf01, "raw_messages.parquet", run)
    quarantined = read_outcome(spark, f"{run}/enriched", accepted=False)
    checked = messages.validate(table(spark, sf01, "raw_messages", BROKER_RECORD))
    assert quarantined.count() == checked.filter("NOT accepted").count()
    assert quarantined.filter("value IS NULL AND reason <> 'blank'").count() == 0


def test_persist_stream_matches_batch_records(spark, sf01):
    got = run_persist(spark, sf01, "scored_messages.parquet", work_dir(spark, "t-persist"))
    records, _ = messages.prediction_records(table(spark, sf01, "scored_messages", BROKER_RECORD))
    cols = [c for c in jobs.RECORD_COLUMNS if c != "timestamp"]
    same(got.select(*cols), records.select(*cols))
    assert got.filter("timestamp IS NULL").count() == 0


def test_daily_counts_stream_equals_batch(spark, sf01):
    run = work_dir(spark, "t-daily")
    history = (spark.readStream.schema(PREDICTION_RECORD)
               .option("pathGlobFilter", "prediction_store.parquet").parquet(sf01))
    jobs.daily_counts_stream(history, f"{run}/counts", f"{run}/ck").awaitTermination()
    got, = VersionedTables(spark, f"{run}/counts").read("counts")
    batch = (table(spark, sf01, "prediction_store", PREDICTION_RECORD)
             .filter(F.col("timestamp").isNotNull())
             .groupBy(utc_date(F.col("timestamp")).alias("day"), "sentiment")
             .agg(F.count(F.lit(1)).cast("long").alias("count")))
    same(got, batch)


def test_landing_folder_reader_sees_appended_files(spark, sf01):
    raw = table(spark, sf01, "raw_messages", BROKER_RECORD)
    landing = f"{work_dir(spark, 't-landing')}/in"
    raw.limit(10).write.parquet(landing)
    stream = read_message_folder(spark, landing)
    assert stream.isStreaming and stream.schema == BROKER_RECORD
    name = f"t_{uuid.uuid4().hex[:8]}"
    q = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table(name).count() == 10


def test_reports_run_on_the_history_the_streams_write(spark, sf01):
    from revsense.operators import reports
    from revsense.sources.history import read_history
    run = work_dir(spark, "t-history")
    run_persist(spark, sf01, "scored_messages.parquet", run)
    history = read_history(spark, f"{run}/history")
    assert {"record_id", "source", "score", "ingest_date"} <= set(history.columns)
    assert history.select("record_id").distinct().count() == history.count()
    recent = reports.recent_reviews(history).collect()
    assert [r["rank"] for r in recent] == list(range(1, 11))
    overview = reports.overview_stats(history).collect()[0]
    assert overview.total == history.count() and overview.avg_score is not None
    assert reports.sentiment_over_time(history, 1, "hour", "latest").count() > 0
