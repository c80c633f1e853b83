"""Bounded samples of labelled texts for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[pd.DataFrame, float]:
    """Up to `per_class` texts of each label (text, label), and the share of label 1.

    Labelled ids are ordered by their hash, so the choice is the same in every
    run and does not depend on how the tables are partitioned. The share is
    that among all labelled rows and corrects for the balanced choice.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("chosen_id"), F.col(label_col).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    one, two = (known.where(F.col("label") == v).orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(per_class) for v in (0, 1))
    chosen = F.broadcast(one.unionAll(two))
    picked = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")).where("text is not null")
    rows = picked.join(chosen, F.col("own_id") == F.col("chosen_id")).select("own_id", "text", "label").toPandas()
    rows = rows.sort_values(["own_id", "text"], ignore_index=True)
    return rows[["text", "label"]], share
