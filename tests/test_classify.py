"""The request-type model on tickets it never saw in training."""

from pyspark.sql import functions as F

from ticketflow.operators import classify, parse
from ticketflow.sources import read_ticket_messages


def test_held_out_accuracy_and_text_only_predictions(spark, medium):
    parsed = parse.parse_messages(read_ticket_messages(spark, medium), keep=())
    model = classify.train(parsed)
    predictions = classify.predict(model, parsed, ("topic", "partition", "offset"))
    held_out = (
        classify.labelled(parsed)
        .where(classify.holdout_flag(F.col("ticket_id")))
        .join(predictions, ["topic", "partition", "offset"])
    )
    total = held_out.count()
    correct = held_out.where(F.col("predicted_type") == F.col("request_type")).count()
    assert total > 100
    assert correct / total >= 0.9
    # Same text, same answer: at most one prediction per distinct request text.
    per_text = predictions.join(parsed.select("topic", "partition", "offset", "request"), ["topic", "partition", "offset"])
    assert per_text.groupBy("request").agg(F.countDistinct("predicted_type").alias("n")).where("n > 1").count() == 0
    assert predictions.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert predictions.count() == parsed.where(F.col("request").isNotNull() & (F.col("request") != "")).count()
