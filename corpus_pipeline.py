"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps; the last one returns the packed pieces. Results are written between the
stages, so a lost executor or a failed stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import language_id, packing, quality_rules, simhash
from tripstar.llm.common import stored, tokenizer_path
from tripstar.llm.queries import WORD_TOKENIZER

# Below it, no language's regression takes the text for its own.
LEAST_LANGUAGE_SCORE = 0.5


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no known language claims.

    The languages are learned from the documents that have a ``lang``. If none has,
    that is an error. An empty table stays empty, and repeated rows are all judged
    alike.
    """
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has a lang to learn languages from")
    judged = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    kept = judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them.
    An empty table stays empty, and repeated rows are all judged alike."""
    judged_by = ["text", "lang", "source"]
    others = F.struct(*(name for name in docs.columns if name not in judged_by)).alias("others")
    kept = quality_rules.judge(docs.select(*judged_by, others)).where("kept")
    return kept.select(*(name if name in judged_by else F.col("others")[name].alias(name) for name in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows are told apart by a number of their own. So of rows with the same id and
    text one stays, and rows without an id are documents like any other, which
    only come after those with one. Null and empty texts are copies of each other,
    and an empty table stays empty.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    ids = rows.select("row_id", "row.doc_id")
    ranked = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(ids, "row_id")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first"))
    return rows.join(first.select("first.row_id"), "row_id", "left_semi").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its tokens.
    Null and empty texts are one end token each, repeated rows are packed each on
    their own, and an empty table gives no pieces."""
    return packing.pack(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
