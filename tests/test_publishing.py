"""Readers of tables that are published together see one build at every moment."""

from __future__ import annotations

import uuid

from lakeledger.sources.catalog import build_path, publish_together, write_build


class WatchedSession:
    """A session that looks at the published tables after every statement."""

    def __init__(self, spark, look):
        self._spark, self._look = spark, look

    def __getattr__(self, name):
        return getattr(self._spark, name)

    def sql(self, statement):
        result = self._spark.sql(statement)
        self._look()
        return result


def test_readers_never_see_two_builds_mixed(spark, scratch_dir):
    layer, names, seen = f"star_{uuid.uuid4().hex[:8]}", ("a", "b", "c"), []

    def write(build):
        paths = {n: build_path(f"{scratch_dir}/{layer}", layer, n, build) for n in names}
        for path in paths.values():
            write_build(spark.range(3).selectExpr("id", f"'{build}' AS made_by"), path)
        return paths

    def look():
        joined = " JOIN ".join([f"{layer}.a", f"{layer}.b USING (id)", f"{layer}.c USING (id)"])
        rows = spark.sql(f"SELECT a.made_by, b.made_by, c.made_by FROM {joined}").collect()
        assert len(rows) == 3
        seen.append({value for row in rows for value in row})

    publish_together(spark, layer, write("one"), "one", "current")
    look()
    publish_together(WatchedSession(spark, look), layer, write("two"), "two", "current")
    assert {len(values) for values in seen} == {1}
    assert seen[0] == {"one"} and seen[-1] == {"two"}
