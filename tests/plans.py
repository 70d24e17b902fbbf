"""Looking into the plans of queries."""

from __future__ import annotations

from contextlib import contextmanager


def joins_above(df, column: str) -> int:
    """How many joins the rows of the table that holds `column` go through."""

    def below(node) -> int:
        children = node.children()
        found = [below(children.apply(i)) for i in range(children.size())]
        if not found:
            return 0 if f"{column}#" in node.output().mkString(" ") else -1
        return max(found) + (node.nodeName() == "Join") if max(found) >= 0 else -1

    return below(df._jdf.queryExecution().optimizedPlan())


@contextmanager
def fixed_plans(spark, broadcast_up_to="-1"):
    """Plans as they run, without changes on the way and, by default, without broadcasts."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for name, value in before.items():
        spark.conf.set(name, value)
