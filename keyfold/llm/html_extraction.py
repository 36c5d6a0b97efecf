"""Extract the main text of web pages with a decision tree over text blocks (Kohlschuetter, Fankhauser and Nejdl, 2010).

The tree is trained with Spark ML on a small table of labelled pages, then compiled to a column expression that
filters each page's array of blocks, so extraction needs no shuffle.
"""

import tomllib
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.frames import with_columns_evaluated_once, pack_columns, unpack_columns
from keyfold.llm.html_blocks import BlockFeatures, flatten
from keyfold.session import cached, create_small_df

MAX_DEPTH = 8

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans: True for main text, False for boilerplate."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_text_blocks(html: Column | str) -> Column:
    """Return an array column with the ``text`` and ``features`` of each block in the page."""

    @F.arrow_udf("array<struct<text: string, features: array<double>>>")
    def parse_blocks(pages: pa.Array) -> pa.Array:
        parsed_pages = (flatten(page.as_py() or "") for page in pages)
        rows = (
            [(text, list(map(float, features))) for text, features in page]
            for page in parsed_pages
        )
        return pa.concat_arrays([pa.array([row], _BLOCKS_ARROW_TYPE) for row in rows])

    return parse_blocks(F.make_valid_utf8(html))


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training pages as ``html`` and ``main_text`` (one block per line)."""
    pages = tomllib.loads(
        files(__package__).joinpath("labelled_pages.toml").read_text(encoding="utf-8")
    )["page"]
    return create_small_df(
        spark,
        [(page["html"], page["main_text"]) for page in pages],
        "html string, main_text string",
    )


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = MAX_DEPTH
) -> Split | bool:
    """Train the block classifier. A block is a positive example if it matches a line of its page's ``main_text``."""
    blocks = labelled_pages.filter("main_text IS NOT NULL").select(
        "main_text", F.inline(extract_text_blocks("html"))
    )
    label = F.array_contains(F.split("main_text", "\n"), F.col("text")).cast("double")
    with cached(
        blocks.select(
            label.alias("label"), array_to_vector(F.col("features")).alias("features")
        )
    ) as examples:
        if examples.isEmpty():
            raise ValueError("the labelled pages have no text to learn from")
        model = DecisionTreeClassifier(maxDepth=max_depth, seed=0).fit(examples)
    return _convert_tree_node(model._call_java("rootNode"))


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add or replace ``text`` and ``n_chars`` with the main text of each full ``html`` page and its length.

    Blocks are joined with newlines. Null, empty and boilerplate-only pages produce empty text, and malformed HTML is
    parsed on a best-effort basis. Rows are processed independently, so ids and duplicates have no effect. Empty input
    returns an empty DataFrame.
    """
    main_blocks = F.filter(
        "blocks", lambda block: _predict_with_tree(tree, block["features"])
    )
    extracted = with_columns_evaluated_once(
        pack_columns(pages, blocks=extract_text_blocks("html")),
        text=F.array_join(main_blocks["text"], "\n"),
    )
    return unpack_columns(
        extracted.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def _convert_tree_node(node) -> Split | bool:
    if node.numDescendants() == 0:
        return node.prediction() == 1.0
    feature = BlockFeatures._fields[node.split().featureIndex()]
    threshold = node.split().threshold()
    return Split(
        feature,
        threshold,
        _convert_tree_node(node.leftChild()),
        _convert_tree_node(node.rightChild()),
    )


def _predict_with_tree(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = features[BlockFeatures._fields.index(tree.feature)] <= tree.threshold
    return F.when(condition, _predict_with_tree(tree.at_most, features)).otherwise(
        _predict_with_tree(tree.above, features)
    )
