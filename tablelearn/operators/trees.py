"""Decision trees: fit with MLlib, inspect and apply as plain tables.

Fitting uses ``pyspark.ml`` (level-wise, with one aggregation per level over
binned features). The fitted model is saved and its node data read back
into a node table: small (at most ``2^(depth+1) - 1`` rows), so it is
brought to the driver and turned into a nested ``CASE`` expression. Scoring
is then a narrow, code-generated projection with no model object on the
executors.

Routing rule: a row goes left when ``x[feature] <= threshold``, or when its
code is in the node's left category set; otherwise right, including codes
never seen in training. (MLlib's own transform can send an unseen code left
when it stores the right-hand set, so it is not used for scoring.)

Categorical features are declared in the vector column's ``ml_attr``
metadata and checked before fitting, since MLlib silently treats a feature
without it as continuous.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.session import spread

NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("parent_id", T.IntegerType(), True),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("is_leaf", T.BooleanType(), False),
        T.StructField("feature", T.IntegerType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("left_categories", T.ArrayType(T.DoubleType()), True),
        T.StructField("rows", T.LongType(), False),
        T.StructField("prediction", T.DoubleType(), False),
        T.StructField("impurity", T.DoubleType(), False),
    ]
)


@dataclass
class Node:
    node_id: int
    parent_id: int | None
    depth: int
    prediction: float
    impurity: float
    rows: int
    feature: int | None = None
    threshold: float | None = None
    left_categories: list[float] | None = None
    left: int | None = None
    right: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None


@dataclass
class Tree:
    kind: str
    nodes: dict[int, Node] = field(default_factory=dict)

    @property
    def root(self) -> Node:
        return self.nodes[0]

    @property
    def num_nodes(self) -> int:
        return len(self.nodes)

    @property
    def leaves(self) -> int:
        return sum(1 for n in self.nodes.values() if n.is_leaf)

    @property
    def depth(self) -> int:
        return max(n.depth for n in self.nodes.values())

    def summary(self) -> str:
        if self.kind not in ("regressor", "classifier"):
            raise ValueError(f"unknown tree kind {self.kind!r}")
        return f"DecisionTreeModel {self.kind} of depth {self.depth} with {self.num_nodes} nodes"

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                n.node_id,
                n.parent_id,
                n.depth,
                n.is_leaf,
                n.feature,
                n.threshold,
                n.left_categories,
                n.rows,
                n.prediction,
                n.impurity,
            )
            for n in sorted(self.nodes.values(), key=lambda n: n.node_id)
        ]
        return spark.createDataFrame(rows, NODE_SCHEMA)


# --- Declaring categorical features ---------------------------------------


def feature_metadata(width: int, categorical: dict[int, int]) -> dict:
    """``ml_attr`` metadata for a vector of ``width`` features, declaring the
    given indices nominal with the given arities."""
    nominal = [{"idx": i, "name": f"f{i}", "num_vals": int(a)} for i, a in sorted(categorical.items())]
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(width) if i not in categorical]
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": width}}


def declared_categorical(df: DataFrame, column: str) -> dict[int, int]:
    """The nominal features declared on a vector column, read back."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    return {int(a["idx"]): int(a["num_vals"]) for a in meta.get("attrs", {}).get("nominal", [])}


def as_ml_vectors(
    df: DataFrame, width: int, categorical: dict[int, int], features: str = "features", out: str = "vec"
) -> DataFrame:
    """Add a dense ``VectorUDT`` column carrying the categorical declaration,
    and verify that the declaration survived."""
    meta = feature_metadata(width, categorical)
    result = df.withColumn(out, array_to_vector(F.col(features)).alias(out, metadata=meta))
    got = declared_categorical(result, out)
    if got != {int(k): int(v) for k, v in categorical.items()}:
        raise RuntimeError(f"categorical declaration lost: wanted {categorical}, found {got}")
    return result


def label_metadata(num_classes: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": "label"}}


# --- Fitting ----------------------------------------------------------------


def fit_tree(
    train: DataFrame,
    kind: str,
    width: int,
    categorical: dict[int, int],
    model_path: str,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str | None = None,
    num_classes: int | None = None,
    features: str = "features",
    label: str = "label",
) -> Tree:
    """Fit a regression or classification tree, save it and return its nodes.

    MLlib caps the bin count at the number of training rows, which would
    change how categories are split, or reject them. So a training set with
    fewer rows than bins is repeated as a whole until it has enough: that
    leaves all shares, and so every split, as they are. The saved model's row
    counts hold the repetitions; the returned ones don't. Bins are at least as
    many as the largest arity.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.regression import DecisionTreeRegressor

    max_bins = max([max_bins, *categorical.values()])
    if kind == "regressor":
        impurity = impurity or "variance"
        if impurity != "variance":
            raise ValueError("a regression tree supports only 'variance' impurity")
        est = DecisionTreeRegressor(impurity=impurity, maxDepth=max_depth, maxBins=max_bins)
    elif kind == "classifier":
        impurity = impurity or "gini"
        if impurity not in ("gini", "entropy"):
            raise ValueError(f"a classification tree supports 'gini' or 'entropy', not {impurity!r}")
        est = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins)
    else:
        raise ValueError(f"unknown tree kind {kind!r}")

    rows = train.limit(max_bins).count()
    copies = -(-max_bins // rows) if rows else 1
    data = train.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy") if copies > 1 else train

    data = as_ml_vectors(spread(data), width, categorical, features, "_vec")
    if kind == "classifier" and num_classes is not None:
        data = data.withColumn(label, F.col(label).alias(label, metadata=label_metadata(num_classes)))
    model = est.setFeaturesCol("_vec").setLabelCol(label).fit(data)
    model.write().save(model_path)
    tree = read_saved_tree(train.sparkSession, model_path, kind)
    for n in tree.nodes.values():
        n.rows //= copies
    return tree


def read_saved_tree(spark: SparkSession, model_path: str, kind: str) -> Tree:
    """Node table of a saved MLlib tree (its ``data`` folder)."""
    rows = spark.read.parquet(f"{model_path}/data").collect()
    by_id = {r["id"]: r for r in rows}
    tree = Tree(kind)

    def visit(node_id: int, parent: int | None, depth: int) -> None:
        r = by_id[node_id]
        n = Node(
            node_id=node_id,
            parent_id=parent,
            depth=depth,
            prediction=float(r["prediction"]),
            impurity=float(r["impurity"]),
            rows=int(r["rawCount"]),
        )
        tree.nodes[node_id] = n
        if r["leftChild"] >= 0:
            split = r["split"]
            n.feature = int(split["featureIndex"])
            values = [float(v) for v in split["leftCategoriesOrThreshold"]]
            if split["numCategories"] >= 0:
                n.left_categories = sorted(values)
            else:
                n.threshold = values[0]
            n.left, n.right = int(r["leftChild"]), int(r["rightChild"])
            visit(n.left, node_id, depth + 1)
            visit(n.right, node_id, depth + 1)

    visit(0, None, 0)
    return tree


# --- Applying ----------------------------------------------------------------


def _goes_left(n: Node, features: Column) -> Column:
    x = F.get(features, n.feature)
    if n.left_categories is not None:
        return F.coalesce(x.isin(*n.left_categories), F.lit(False))
    return F.coalesce(x <= F.lit(n.threshold), F.lit(False))


def route(tree: Tree, features: Column, value: str = "prediction") -> Column:
    """Nested ``CASE`` giving each row's leaf prediction (``value`` =
    'prediction') or leaf id (``value`` = 'leaf')."""

    def build(node_id: int) -> Column:
        n = tree.nodes[node_id]
        if n.is_leaf:
            return F.lit(n.prediction) if value == "prediction" else F.lit(n.node_id)
        return F.when(_goes_left(n, features), build(n.left)).otherwise(build(n.right))

    return build(0)


def predict(tree: Tree, df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("prediction", route(tree, F.col(features)))


def predict_leaf(tree: Tree, df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("leaf_id", route(tree, F.col(features), "leaf")).withColumn(
        "prediction", route(tree, F.col(features))
    )


# --- Describing ----------------------------------------------------------------


def _number(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def rules(tree: Tree) -> list[tuple[int, int | None, str | None, str]]:
    """(node_id, parent_id, side, rule) for every node, without random ids."""
    out = []
    for n in sorted(tree.nodes.values(), key=lambda n: n.node_id):
        side = None
        if n.parent_id is not None:
            side = "left" if tree.nodes[n.parent_id].left == n.node_id else "right"
        if n.is_leaf:
            rule = f"predict {repr(float(n.prediction))}"
        elif n.left_categories is not None:
            rule = f"feature {n.feature} in {{{','.join(_number(c) for c in n.left_categories)}}}"
        else:
            rule = f"feature {n.feature} <= {repr(float(n.threshold))}"
        out.append((n.node_id, n.parent_id, side, rule))
    return out
