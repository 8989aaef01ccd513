"""A random forest trained with Spark ML and scored using only Spark SQL functions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.scratch import spill

_NODES_TYPE = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as a flat node list. Leaves point to themselves, so any traversal can take ``depth`` steps."""

    roots: list[int]
    nodes: list[dict]
    depth: int

    @staticmethod
    def train(
        examples: DataFrame,
        num_trees: int,
        max_depth: int,
        max_examples: int,
        seed: int = 0,
    ) -> Forest:
        """Fit on up to ``max_examples`` hash-sampled rows of ``features`` (doubles) and a boolean ``label``."""
        sort_key = F.xxhash64("features", "label", F.lit(seed))
        sample = spill(
            examples.select("features", "label").orderBy(sort_key).limit(max_examples),
            "examples",
        )
        if sample.select("label").distinct().count() < 2:
            raise ValueError("Training needs examples of both kinds")
        # A single sorted partition makes the bootstrap samples, and therefore the trees, reproducible on any cluster.
        train_df = sample.coalesce(1).sortWithinPartitions(sort_key)
        train_df = train_df.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(train_df)
        node_matches = iter(_NODE_PATTERN.findall(model.toDebugString))
        nodes = []
        return Forest(
            [_parse_tree(node_matches, nodes) for _ in range(num_trees)],
            nodes,
            max_depth,
        )

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees voting positive. Pass precomputed ``features``, as it is read at every step."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_TYPE)

        def select_child(node_idx: Column, _: Column) -> Column:
            node = nodes[node_idx]
            return F.when(
                features[node["feature"]] <= node["threshold"], node["low"]
            ).otherwise(node["high"])

        def add_vote(total: Column, root: Column) -> Column:
            return (
                total
                + nodes[
                    F.aggregate(
                        F.array_repeat(F.lit(0), self.depth), root, select_child
                    )
                ]["vote"]
            )

        return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote) / len(self.roots)

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> Forest:
        """Deserialize a model from the output of ``to_json``."""
        return Forest(**json.loads(text))


def _parse_tree(node_matches: Iterator[tuple[str, str, str]], nodes: list[dict]) -> int:
    """Parse the next tree from a preorder listing, append its nodes to ``nodes`` and return its root index."""
    feature, threshold, vote = next(node_matches)
    node_idx = len(nodes)
    node = {
        "feature": 0,
        "threshold": 0.0,
        "low": node_idx,
        "high": node_idx,
        "vote": float(vote or 0),
    }
    nodes.append(node)
    if feature:
        node.update(
            feature=int(feature),
            threshold=float(threshold),
            low=_parse_tree(node_matches, nodes),
        )
        node.update(high=_parse_tree(node_matches, nodes))
    return node_idx
