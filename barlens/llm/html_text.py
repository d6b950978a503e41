"""Extract the main text of web pages by classifying blocks with a decision tree.

MLlib fits the tree on labelled pages. Its few hundred nodes are then shipped with the tasks, so
each page is flattened, classified and reassembled within its partition, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, xxhash64

from barlens.llm.corpus import text_or_empty
from barlens.llm.kernels.html_blocks import SplitNode, labelled_blocks, main_texts
from barlens.sources.workspace import pin

MAX_LABELLED_PAGES = 5000


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using a decision tree over ``kernels.html_blocks.FEATURES``."""

    tree: SplitNode | bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_pages: int = MAX_LABELLED_PAGES,
        max_depth: int = 8,
        min_leaf_size: int = 10,
    ) -> MainTextExtractor:
        """Train on rows of ``html`` and the expected main ``text``, which has one block per line.

        At most ``max_pages`` rows are sampled by hash. Nulls are treated as empty strings. If the
        training data has no blocks, the extractor keeps all visible text.
        """
        html = coalesce(train_df["html"], lit(""))
        pages = train_df.select(
            html.alias("html"), text_or_empty(train_df).alias("text")
        )
        sample = pages.orderBy(xxhash64("html", "text")).limit(max_pages)
        blocks = pin(
            sample.mapInArrow(labelled_blocks, "features array<double>, label double")
        )
        if blocks.isEmpty():
            return cls(True)
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_size, seed=42
        )
        model = classifier.fit(
            blocks.withColumn("features", array_to_vector("features"))
        )
        return cls(_convert_mllib_tree(model._java_obj.rootNode()))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main text from each page's full ``html``.

        Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are decoded,
        whitespace within a block is collapsed, and blocks are joined with newlines. Null or empty
        pages and pages with no article yield empty text; malformed markup is parsed on a
        best-effort basis. Rows are processed independently, so duplicates get the same result and
        IDs and URLs may be null. Other columns are ignored.
        """
        return (
            pages.selectExpr(
                "bigint(page_id) AS page_id",
                "string(url) AS url",
                "coalesce(html, '') AS html",
            )
            .mapInArrow(
                partial(main_texts, self.tree), "page_id long, url string, text string"
            )
            .withColumn("n_chars", length("text").cast("long"))
        )


def _convert_mllib_tree(node: JavaObject) -> SplitNode | bool:
    """Convert a JVM tree to Python, since MLlib's Python model does not expose its nodes."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    children = _convert_mllib_tree(node.leftChild()), _convert_mllib_tree(
        node.rightChild()
    )
    return SplitNode(split.featureIndex(), split.threshold(), *children)
