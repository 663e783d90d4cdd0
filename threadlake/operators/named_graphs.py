"""The community graphs of the dashboard: strong links drawn between user names.

Nodes are names, not ids. Users who share a name are one node, a user recorded under two names is
two, and all unknown users are the one node whose label is null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from threadlake.operators.interactions import STRONG_EDGE_WEIGHT, strong_links
from threadlake.operators.joins import stage_for_lookup, join_endpoint_details, lookup
from threadlake.operators.ranking import add_row_numbers
from threadlake.operators.users import count_recorded_names
from threadlake.runtime.scratch import stage

EDGE_MODES = ("first", "sum", "directed")

_RECORD_COUNT_COLUMNS = ("source_count", "target_count")


def named_links(
    actions: DataFrame, users: DataFrame, min_weight: int = STRONG_EDGE_WEIGHT
) -> DataFrame:
    """The strong links, once for every combination of user records that match their two ends."""
    names = count_recorded_names(users)
    links = _join_names_with_counts(
        stage_for_lookup(strong_links(actions, min_weight), names), names
    )
    for count in _RECORD_COUNT_COLUMNS:
        links = links.withColumn(count, explode(sequence(lit(1), count)))
    return links.drop(*_RECORD_COUNT_COLUMNS)


def _join_names_with_counts(links: DataFrame, names: DataFrame) -> DataFrame:
    """The named links with the `_RECORD_COUNTS` of their ends. Equal records are joined as one."""
    return join_endpoint_details(links, names).fillna(1, _RECORD_COUNT_COLUMNS)


def channel_graphs(
    actions: DataFrame, users: DataFrame, min_weight: int = STRONG_EDGE_WEIGHT
) -> dict[str, DataFrame]:
    """The `tables` of the graphs that each channel forms on its own, all from the same few jobs."""
    separate = actions.withColumn("network", struct("channel_name", "network"))
    return {
        name: rows.select("network.*", *rows.drop("network").columns)
        for name, rows in NamedGraphs.of(separate, users, min_weight).tables().items()
    }


@dataclass(frozen=True)
class NamedGraphs:
    """The chart tables of every `network` in some `strong_links`, given the `recorded_names`."""

    links: DataFrame
    names: DataFrame

    @classmethod
    def of(
        cls, actions: DataFrame, users: DataFrame, min_weight: int = STRONG_EDGE_WEIGHT
    ) -> NamedGraphs:
        """The graphs of `actions`, which are read once for all tables."""
        names = count_recorded_names(users)
        return cls(stage_for_lookup(strong_links(actions, min_weight), names), names)

    def tables(self, mode: str = "first") -> dict[str, DataFrame]:
        """The `edges`, `nodes` and `weights`."""
        return {
            "edges": self.edges(mode),
            "nodes": self.nodes,
            "weights": self.weight_distribution(),
        }

    @cached_property
    def _links(self) -> DataFrame:
        return stage(_join_names_with_counts(self.links, self.names))

    def weight_distribution(self) -> DataFrame:
        """How many `named_links` of each weight a network has."""
        copies = col("source_count") * col("target_count")
        return self._links.groupBy("network", "weight").agg(
            F.sum(copies).alias("distribution")
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The (network, id, label) of all nodes, numbered from 0 by label with null first."""
        label = explode(array("source_name", "target_name")).alias("label")
        labels = self._links.select("network", label).distinct()
        numbered = add_row_numbers(labels, "network", ["label"])
        return stage(numbered.select("network", col("position").alias("id"), "label"))

    def edges(self, mode: str = "first") -> DataFrame:
        """The edges to draw. Links from an unnamed user are left out; links to one stay.

        Where several links join the same two nodes, `first` draws the one that starts at the
        lower node and ignores the others, `sum` draws it with the weight of them all, and
        `directed` draws one edge per direction with the weight of that direction.
        """
        if mode not in EDGE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(EDGE_MODES)}, not {mode!r}"
            )
        ends = ["from_id", "to_id"]
        pair = ends if mode == "directed" else [least(*ends), greatest(*ends)]
        link = struct(
            "from_id", "target", "source", "to_id", "from_label", "to_label", "weight"
        )
        chosen = (
            self._numbered_links()
            .groupBy("network", *pair)
            .agg(F.min(link).alias("first"), F.sum("weight").alias("total"))
        )
        value = col("first.weight" if mode == "first" else "total")
        return chosen.select(
            "network",
            *(f"first.{name}" for name in (*ends, "from_label", "to_label")),
            value.alias("value"),
            value.cast("string").alias("title"),
        )

    def _numbered_links(self) -> DataFrame:
        links = self._links.filter(col("source_name").isNotNull()).withColumnsRenamed(
            {"source_name": "from_label", "target_name": "to_label"}
        )
        for end in ("from", "to"):
            nodes = self.nodes.withColumnsRenamed(
                {"id": f"{end}_id", "label": f"{end}_label"}
            )
            links = lookup(links, nodes, ["network", f"{end}_label"])
        # Only the null label finds no node by equality, and it always has the number 0.
        return links.fillna({"to_id": 0})
