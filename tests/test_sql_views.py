"""Views published once for SQL users equal the library's views, also over rows that arrive later."""

from pyspark.sql import functions as F

from logloom.plans.inputs import Inputs
from logloom.plans.jobs import route
from logloom.plans.sql_views import publish_views
from logloom.sources.tables import table_path


def test_published_views_show_later_rows(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    i = Inputs(spark, root)
    parts = {"log": i.tables.activity_log, "lines": i.tables.archive_line, "spans": i.tables.trace_span}
    names = []
    for late in (0, 1):
        log, lines, spans = (df.where(F.pmod(F.xxhash64(df.columns[0]), F.lit(2)) == late) for df in parts.values())
        route(log, i.rules, f"{scratch}/routed")
        lines.select("line").write.mode("append").text(f"{scratch}/archive")
        spans.write.mode("append").parquet(f"{scratch}/spans")
        names = names or publish_views(spark, routed=f"{scratch}/routed", legacy=table_path(root, "legacy_search_log"),
                                       archive=f"{scratch}/archive", spans=f"{scratch}/spans", prefix="test_")
    for name, expected in zip(names, (i.assistant_logs(), i.notebook_logs(), i.archive_logs(), i.token_usage())):
        found = spark.table(name)
        assert found.columns == expected.columns
        assert expected.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name
