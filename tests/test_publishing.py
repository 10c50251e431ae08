"""Publishing: tables that fail their checks keep the version readers have."""

from __future__ import annotations

from tessera.operators.publishing import publish, published
from tessera.plans import quality


def test_failing_tables_keep_their_version(spark, tmp_path):
    schema, location = "k string, quality_class string", str(tmp_path)
    assert published(spark, location, "a") is None

    def run(a, b):
        frames = {"a": spark.createDataFrame(a, schema), "b": spark.createDataFrame(b, schema)}
        return {r.table_name: tuple(r)[1:] for r in publish(frames, {"a": ["k"], "b": ["k"]}, location).collect()}

    def seen(name):
        return sorted(map(tuple, published(spark, location, name).collect()))

    good, better = [("x", "star"), ("y", None)], [("x", "bad")]
    assert run(good, []) == {"a": (2, 0, 0, 0, True), "b": (0, 0, 0, 0, True)}
    bad = [("x", "star"), ("x", "good"), ("x", "good"), ("y", ""), (None, "great"), (None, "bad")]
    assert run(bad, better) == {"a": (6, 2, 2, 2, False), "b": (1, 0, 0, 0, True)}
    assert seen("a") == good and seen("b") == better


def test_warehouse(spark, odd, tmp_path):
    report = {r.table_name: r for r in quality.warehouse_publish(spark, odd, str(tmp_path)).collect()}
    assert set(report) == set(quality.OUTPUT_KEYS)
    for name, df in quality.computed_outputs(spark, odd).items():
        assert report[name].n_rows == df.count()
        stored = published(spark, str(tmp_path), name)
        assert (stored is not None) == report[name].published
