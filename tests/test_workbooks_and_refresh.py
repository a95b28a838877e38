"""Workbook decoding from real XLSX bytes, and the weekly run end to end."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import date

from terrapulse.plans import fires, prices, refresh

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(sheets: list[str], active: int, shared: list[str], styles: str | None) -> bytes:
    """A minimal workbook: several sheets, one active, optional styles."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook {NS} xmlns:r="{REL}"><bookViews><workbookView activeTab="{active}"/>'
                    "</bookViews><sheets>"
                    + "".join(f'<sheet name="s{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                              for i in range(len(sheets)))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" '
                              f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
                    + "</Relationships>")
        for i, body in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        zf.writestr("xl/sharedStrings.xml",
                    f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        if styles:
            zf.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weekly_run_tables_equal_the_direct_jobs(spark, sf0001):
    from terrapulse.plans import clearing, kpis, weather
    from terrapulse.sources.warehouse import Warehouse
    root = tempfile.mkdtemp(prefix="terrapulse-warehouse-")
    refresh.weekly_refresh(spark, sf0001, root)
    wh = Warehouse(spark, root)
    assert _same(wh.latest("mart/fires_weekly"), fires.fires_weekly(spark, sf0001))
    assert _same(wh.latest("mart/clearing_annual"), clearing.clearing_annual(spark, sf0001))
    assert _same(wh.latest("mart/climate_monthly"), weather.climate_monthly(spark, sf0001))
    assert _same(wh.latest("mart/prices_monthly"), prices.prices_monthly(spark, sf0001))
    assert _same(wh.latest("mart/kpis"), kpis.kpi_snapshot(spark, sf0001))
    assert _same(wh.latest("stage/prices"), prices.stage_prices(spark, sf0001))


def test_audit_counts_equal_the_loads_and_rejections(spark, sf0001):
    from terrapulse.plans import audit, clearing, quality_checks, weather
    rows = {r.source: r for r in audit.load_audit(spark, sf0001,
                                                  tempfile.mkdtemp(prefix="terrapulse-audit-")).collect()}
    loads = {"fires": fires.load_fire_detections, "clearing": clearing.load_clearing_features,
             "stations": weather.load_station_catalog, "weather": weather.load_weather_readings,
             "prices": prices.load_price_workbooks}
    rejected = {r.source: 0 for r in rows.values()}
    for source, df in quality_checks.validated_feeds(spark, sf0001).items():
        rejected[source] = df.where("size(errors) > 0").count()
    for source, build in loads.items():
        r = rows[source]
        assert (r.status, r.error_msg) == ("success", None)
        assert r.records_loaded == build(spark, sf0001).count()
        assert r.rejected == rejected[source]
        assert r.started_at <= r.finished_at


def test_quality_report_equals_its_parts(spark, sf0001):
    from pyspark.sql import functions as F
    from terrapulse.plans import quality_checks
    report = quality_checks.quality_report(spark, sf0001)
    not_null = quality_checks.check_not_null(spark, sf0001).withColumn("check", F.lit("not_null"))
    accepted = quality_checks.check_accepted_values(spark, sf0001) \
        .withColumn("check", F.lit("accepted_values"))
    parts = not_null.unionByName(accepted)
    assert _same(report.where(F.col("check") != "unique").select(*parts.columns), parts)
    unique = report.where(F.col("check") == "unique")
    assert unique.count() == 5 and unique.where(~F.col("passed")).count() == \
        quality_checks.check_unique(spark, sf0001).select("table_name", "column_name").distinct().count()


def test_command_line_runs_a_job(spark, sf0001):
    from terrapulse.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="terrapulse-cli-"), "weekly")
    assert main(["run", "fires.fires_weekly", sf0001, "--out", out]) == 0
    assert _same(spark.read.parquet(out), fires.fires_weekly(spark, sf0001))


def test_rerun_raises_each_alert_once(spark, sf001):
    from terrapulse.sources.warehouse import Warehouse
    root = tempfile.mkdtemp(prefix="terrapulse-warehouse-")
    refresh.weekly_refresh(spark, sf001, root)
    refresh.weekly_refresh(spark, sf001, root)
    alerts = Warehouse(spark, root).read("log/alerts").collect()
    assert len(alerts) == 1 and alerts[0].total_fires > alerts[0].threshold
