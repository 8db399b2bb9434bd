"""Manual yes/no label normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import presets
from tillroll.functions.text import trim_all


def normalize_labels(df: DataFrame, label_col: str = "is_food_corner",
                     type_col: str = "type_food_or_bev_or_other") -> DataFrame:
    """Trim and lower labels; yes/no spellings become 'yes'/'no'; is_fc is true only for 'yes'."""
    raw = F.lower(trim_all(F.col(label_col)))
    label = (F.when(raw.isin(presets.LABEL_YES), F.lit("yes"))
             .when(raw.isin(presets.LABEL_NO), F.lit("no")).otherwise(raw))
    return df.withColumns({
        "label": label,
        "is_fc": F.coalesce(label == "yes", F.lit(False)),
        "fc_type": F.lower(trim_all(F.col(type_col))),
    })
