"""Document quality by co-training a text classifier and a metadata classifier.

The two classifiers see different views of a document: its words and style, and
what is known of its page. Each is trained on labelled documents and on those
unlabelled ones that the other is sure of. A calibration on labelled documents
that neither has seen combines their scores. A classifier weighs only the terms
whose presence goes most with the labels: most words occur in a few documents,
and a classifier of all words would learn those documents by heart.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables, bounded_sample, hash_share

#: Documents of each class, and documents without a label, that training uses at most.
FIT_DOCUMENTS = 8_000
ROUNDS = 2
#: A classifier passes on its label for a document from this probability on.
CONFIDENT = 0.95
VIEWS = ("text", "page")
#: Terms that a classifier weighs: those with the highest chi-squared statistic on its labelled documents.
WEIGHED_TERMS = 300
#: Tasks of each of the many passes over the training documents, whose number is bounded.
FIT_TASKS = 4


class QualityModel(NamedTuple):
    terms: PipelineModel
    text: LogisticRegressionModel
    page: LogisticRegressionModel
    both: PipelineModel


def _level(name: str, value: Column) -> Column:
    """A term that names a number's size in steps of half a power of two."""
    return F.concat(F.lit(f"{name}="), F.coalesce(F.round(2 * F.log2(value + F.lit(1e-4))), F.lit(-99.0)).cast("int").cast("string"))


def document_views(docs: DataFrame, text_column: str, id_column: str, page_columns: tuple[str, ...]) -> DataFrame:
    """``(id, text_terms, page_terms)``: terms of the text, and of page columns and layout."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in page_columns]).alias("page"))
    rows = rows.withColumns({"words": F.split(F.lower("text"), r"[^\p{L}]+"), "length": F.length("text") + F.lit(1)})
    distinct = F.array_distinct("words")
    style = F.array(
        _level("#symbols", F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s.,]")) / F.col("length")),
        _level("#capitals", F.regexp_count("text", F.lit(r"\p{Lu}")) / F.col("length")),
        _level("#distinct", F.size("distinct") / F.size("words")),
    )
    layout = F.array(_level("#length", F.col("length")), _level("#lines", F.regexp_count("text", F.lit("\n")) / F.col("length")))
    return rows.withColumn("distinct", distinct).select("id", F.concat("distinct", style).alias("text_terms"), F.concat("page", layout).alias("page_terms"))


def _telling_terms(labelled: DataFrame, view: str) -> CountVectorizerModel:
    """Choose the terms to weigh. The result turns ``text_terms`` into the vector ``text_view``, and so on."""
    classes = labelled.agg(F.count("*").alias("docs"), F.sum("label").alias("good")).first()
    terms = labelled.select("label", F.explode(F.array_distinct(f"{view}_terms")).alias("term")).groupBy("term")
    terms = terms.agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    difference = F.col("good") * classes.docs - F.col("n") * classes.good
    chi_squared = F.try_divide(difference * difference, F.col("n") * (classes.docs - F.col("n")))
    chosen = terms.orderBy(chi_squared.desc_nulls_last(), "term").limit(WEIGHED_TERMS).collect()
    return CountVectorizerModel.from_vocabulary([t.term for t in chosen], f"{view}_terms", f"{view}_view", binary=True)


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    learner = LogisticRegression(featuresCol=f"{view}_view", labelCol="label", regParam=0.002, maxIter=20)
    return learner.setRawPredictionCol(f"{view}_raw").setProbabilityCol(f"{view}_probability").setPredictionCol(f"{view}_label").fit(rows.coalesce(FIT_TASKS))


def _margins(rows: DataFrame, text: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
    rows = page.transform(text.transform(rows))
    return rows.withColumns({f"{v}_margin": vector_to_array(f"{v}_raw")[1] for v in VIEWS})


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    page_columns: tuple[str, ...] = ("source", "lang"),
) -> QualityModel | None:
    """Train on documents with a row in ``labels(id_column, label)``, where 1 is good and 0 is bad.

    Null unless both classes occur. A document with several labels is good only if all are.
    """
    tables = RunTables(docs.sparkSession, "quality")
    known = labels.where("label is not null").groupBy(id_column).agg(F.min("label").cast("double").alias("label"))
    marked = tables.save(docs.select(id_column).join(known, id_column, "left"), "marked")
    # All rows without a label are one stratum, so its bound holds for them together.
    drawn = bounded_sample(marked, id_column, "label", FIT_DOCUMENTS)
    # Three strata of bounded size: small enough to broadcast, so that no text is shuffled.
    drawn = F.broadcast(drawn.select(F.col(id_column).alias("id"), "label").distinct())
    chosen = docs.join(drawn, docs[id_column] == drawn["id"], "left_semi")
    views = tables.save(document_views(chosen, text_column, id_column, page_columns).join(drawn, "id"), "views")
    held = hash_share("id", seed=1) < 0.25
    known = views.where("label is not null")
    if any(known.where(part).select("label").distinct().count() < 2 for part in (held, ~held)):
        return None
    terms = PipelineModel([_telling_terms(known.where(~held), view) for view in VIEWS])
    weighed = tables.save(terms.transform(views).select("id", "label", "text_view", "page_view"), "weighed")
    labelled, calibration = weighed.where(F.col("label").isNotNull() & ~held), weighed.where(F.col("label").isNotNull() & held)
    unlabelled = weighed.where("label is null").drop("label")

    text, page = _fit(labelled, "text"), _fit(labelled, "page")
    for _ in range(ROUNDS):
        scored = _margins(unlabelled, text, page)
        sure = {v: F.greatest(*[vector_to_array(f"{v}_probability")[i] for i in (0, 1)]) >= CONFIDENT for v in VIEWS}
        lent = {v: scored.where(sure[v]).select("id", "text_view", "page_view", F.col(f"{v}_label").alias("label")) for v in VIEWS}
        text, page = _fit(labelled.unionByName(lent["page"]), "text"), _fit(labelled.unionByName(lent["text"]), "page")
    both = VectorAssembler(inputCols=["text_margin", "page_margin"], outputCol="margins")
    rows = both.transform(_margins(calibration, text, page))
    return QualityModel(terms, text, page, PipelineModel([both, LogisticRegression(featuresCol="margins", labelCol="label").fit(rows.coalesce(FIT_TASKS))]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    least_score: float = 0.5,
    text_column: str = "text",
    id_column: str = "doc_id",
    page_columns: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """Score every document's quality with classifiers trained on the labelled ones.

    Returns, for each row of ``docs``: its id, ``text_margin`` and ``page_margin`` (the two
    classifiers' log odds), ``score`` (the calibrated probability of good quality) and
    ``kept`` (a score of ``least_score`` or more). Null texts count as empty. Without labels of
    both classes nothing can be learnt: the scores are null and all documents are
    kept. Columns other than those named are ignored.
    """
    model = train_quality(docs, labels, text_column, id_column, page_columns)
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.select(id_column, nothing.alias("text_margin"), nothing.alias("page_margin"), nothing.alias("score"), F.lit(True).alias("kept"))
    views = model.terms.transform(document_views(docs, text_column, id_column, page_columns))
    scored = model.both.transform(_margins(views, model.text, model.page))
    score = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_column), "text_margin", "page_margin", score.alias("score"), (score >= least_score).alias("kept"))
