"""Connected components of links between texts, stored in the shared checkpoint folder on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerfold.llm.common import stored
from ledgerfold.operators import groups


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its smallest node."""
    return groups.connected_components(links, lambda table: stored(table, "links"))
