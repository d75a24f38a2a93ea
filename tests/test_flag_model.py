"""The learned route flag: held-out accuracy and coverage of every row with text."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tidings.operators import flag_model
from tidings.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_flag_model_reaches_ninety_percent_on_held_out_rows(spark, tables):
    messages = read_table(spark, folder(tables), "chat_messages")
    predictions = flag_model.infer_missing_flag(messages)
    accuracy = flag_model.holdout_accuracy(messages, predictions).first()
    assert accuracy.rows > 0 and accuracy.accuracy >= 0.9
    with_text = messages.filter(F.col("text").isNotNull())
    assert predictions.count() == with_text.count()
    assert predictions.select("seq").distinct().count() == predictions.count()


def test_flag_model_predicts_blank_and_unflagged_rows(spark):
    messages = read_table(spark, folder("sf0.01"), "chat_messages")
    model = flag_model.fit_flag_model(messages)
    # Short texts made up for the test: blank, Hebrew, Arabic and Latin only.
    odd = spark.createDataFrame(
        [(1, ""), (2, "   "), (3, "שלום עולם"),
         (4, "مرحبا بالعالم"), (5, "just latin")],
        "seq long, text string")
    got = {r.seq: r.predicted for r in flag_model.predict_flags(model, odd).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[3] is True and got[4] is False
