"""From raw documents to a training corpus, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables. Its result is written as Parquet in the shared
folder and read again by the next one, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.decontamination import remove_leaks
from ticketflow.llm.exact_dedup import exact_duplicates
from ticketflow.llm.jobs import SOURCE_WEIGHTS
from ticketflow.llm.language import UNKNOWN, identify_language, learn_profiles
from ticketflow.llm.mixing import mix_sources
from ticketflow.llm.near_dedup import near_duplicates
from ticketflow.llm.tables import RunTables


#: Names each row from the first stage to the last, as document ids can be null or repeated.
ROW = "corpus_row"
#: Numbers the copies of a document in the corpus, from 1.
COPY = "corpus_copy"


def _one_of_each(docs: DataFrame, decisions: DataFrame, group: str) -> DataFrame:
    """Of each ``group`` in ``decisions``, the row with the smallest document id; rows without an id come last."""
    rows = docs.select(ROW, "doc_id", F.xxhash64("text", "source").alias("content")).join(decisions.select(ROW, group), ROW)
    first = rows.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that can have no language: those that are null or have no letters. Number the others."""
    # The other columns travel as one, as the language's columns may have the same names.
    others = F.struct([name for name in docs.columns if name != "text"]).alias("others")
    judged = identify_language(docs.select("text", others), learn_profiles(docs))
    # Without labels no language is learnt and none is recognised; texts with letters stay all the same.
    kept = judged.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return kept.select("text", "others.*").select(docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of those with the same text."""
    return _one_of_each(docs, exact_duplicates(docs, id_column=ROW), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _one_of_each(docs, near_duplicates(docs, id_column=ROW), "component_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return remove_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    # Texts are distinct by now. Unlike the rows' numbers, their digests don't depend on how the files were split.
    docs = docs.withColumn(ROW, F.sha2("text", 256))
    copies = mix_sources(docs, SOURCE_WEIGHTS, id_column=ROW).where("copies > 0")
    copies = copies.select(ROW, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(COPY))
    return docs.join(copies, ROW).drop(ROW)


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training corpus made of the ``documents`` table in ``root``."""
    tables, docs = RunTables(spark, "corpus"), spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
