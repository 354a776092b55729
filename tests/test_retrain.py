from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowcast.jobs.retrain import retrain
from rowcast.model import TREE
from rowcast.sources.model_store import save_model
from tests.builders import (
    SMALL_SPEC,
    TYPED_SCHEMA,
    make_training_rows,
    make_stump,
    table,
)
from tests.comparisons import read_trainable_survey, weighted_f1


def test_only_a_strictly_better_model_is_promoted(spark, path):
    df = table(spark, make_training_rows(500), TYPED_SCHEMA).withColumnRenamed(
        "label", "y"
    )
    save_model(spark, make_stump(model_id=7, saved_at_micros=0), path("store"))

    def run_retrain(source_df):
        return retrain(
            spark,
            source_df,
            path("store"),
            spec=SMALL_SPEC,
            grids={TREE: {"maxDepth": (3,)}},
        )

    first_run = run_retrain(df)
    assert first_run.decision.promoted and first_run.served.model_id == 8

    # The online split is excluded from training, so corrupting it yields the same model and F1 score.
    online_ids = [
        row.row_id for row in first_run.rows.filter("split = 'online'").collect()
    ]
    corrupted_col = F.when(F.col("row_id").isin(online_ids), 0.0).otherwise(F.col("c"))
    second_run = run_retrain(df.withColumn("c", corrupted_col))
    assert len(online_ids) == 100 and second_run.new.scaling == first_run.new.scaling
    assert second_run.decision.new_f1 == second_run.decision.old_f1
    assert not second_run.decision.promoted and second_run.served.model_id == 8
    assert len(list(Path(path("store")).glob("version=*"))) == 2
    assert (
        spark.read.json(path("store/promotion"), multiLine=True).first().promoted
        is False
    )
