"""Finding out what a job reads and what it shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame


def _nodes(node) -> Iterator:
    yield node
    if "QueryStage" in node.nodeName():
        yield from _nodes(node.plan())
    for index in range(node.children().size()):
        yield from _nodes(node.children().apply(index))


def _get_operator_metrics(
    rows: DataFrame, operator: str, metric: str, column: str
) -> list[int]:
    assert rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().executedPlan()
    chosen = (node for node in _nodes(plan) if node.nodeName().startswith(operator))
    return [
        node.metrics().apply(metric).value()
        for node in chosen
        if column in node.schema().fieldNames()
    ]


def count_scanned_holdings(rows: DataFrame) -> int:
    """How many rows the scans of stored holdings put out while ``rows`` is computed."""
    return sum(_get_operator_metrics(rows, "Scan", "numOutputRows", "cusip"))


def count_scanned_rows(rows: DataFrame, column: str) -> int:
    """How many rows the scans that read this column put out while ``rows`` is computed."""
    return sum(_get_operator_metrics(rows, "Scan", "numOutputRows", column))


def count_shuffled_holdings(rows: DataFrame, column: str = "value") -> list[int]:
    """The rows of each shuffle that carries a column of the holdings as it was filed."""
    return _get_operator_metrics(rows, "Exchange", "shuffleRecordsWritten", column)


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Corrupt files on purpose for a while, so that a job fails if it opens one."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)
