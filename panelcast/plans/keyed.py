"""Panel and forecast jobs for dated counts whose series keys and groups are supplied as tables."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.domain import CALENDAR_FEATURES, OFFICE, SEED
from panelcast.models.boosting import TreeSettings
from panelcast.models.per_office import OFFICE_SETTINGS, OfficeModels
from panelcast.operators.features import with_calendar_features
from panelcast.operators.keyed_panel import (
    KEY,
    build_keyed_panel,
    find_unmatched_counts,
)
from panelcast.sources.folders import materialize, save_table

KEYS_PER_MODEL = 10


def publish_keyed_panel(counts: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Return the keyed panel and write counts with no matching key to ``without_key``."""
    counts = materialize(counts)
    keys = materialize(keys)
    find_unmatched_counts(counts, keys).write.parquet(f"{folder}/without_key")
    return build_keyed_panel(counts, keys)


def run_keyed_forecast(
    counts: DataFrame,
    keys: DataFrame,
    calendar: DataFrame,
    folder: str,
    days: int = 28,
    settings: TreeSettings = OFFICE_SETTINGS,
    keys_per_model: int = KEYS_PER_MODEL,
) -> DataFrame:
    """Predict ``cnt_p`` for every key on each of the ``days`` dates after the last observation.

    ``keys`` has ``series_key``, ``key_group`` and ``group_flags``. Keys are hashed into batches of
    about ``keys_per_model``, and each batch shares one model, like the brands of an office. Counts
    are normalized by their key's mean so that low- and high-volume keys have equal training weight.
    Predictions are clipped at 0, and keys with no observations are predicted as 0.

    Writes ``forecast``, ``models``, the key-to-model assignments (``batches``) and the unmatched
    counts (``without_key``) to a new ``folder``.
    """
    counts = materialize(counts)
    keys = materialize(keys)
    find_unmatched_counts(counts, keys).write.parquet(f"{folder}/without_key")
    last_date = counts.agg(F.max("date_t")).first()[0]
    num_keys, num_groups = keys.agg(
        F.count("*"), F.max(F.array_size("group_flags"))
    ).first()
    batches = _assign_key_batches(
        build_keyed_panel(counts, keys), keys, ceil(num_keys / keys_per_model) or 1
    )
    batches = save_table(batches, f"{folder}/batches")

    group_flags = {
        f"in_group_{i}": F.col("group_flags")[i] for i in range(num_groups or 0)
    }
    panel = build_keyed_panel(
        counts, batches, last_date and last_date + timedelta(days), by="office_id"
    )
    features_df = with_calendar_features(panel, calendar).withColumns(group_flags)
    is_history = F.col("date_t") <= F.lit(last_date)
    scaled_count = F.try_divide("cnt", "level")
    train_df = features_df.where(is_history & scaled_count.isNotNull()).withColumn(
        "cnt", scaled_count
    )
    features = ["brand", *CALENDAR_FEATURES, *group_flags]
    models = OfficeModels.fit(train_df, features, settings).save(f"{folder}/models")
    predictions = models.predict(
        features_df.where(~is_history), [KEY, "date_t", "key_group", "level"]
    )
    cnt_p = F.greatest(F.col("cnt_p") * F.col("level"), F.lit(0.0))
    return save_table(
        predictions.withColumn("cnt_p", cnt_p).drop("level"), f"{folder}/forecast"
    )


def _assign_key_batches(
    panel: DataFrame, keys: DataFrame, num_batches: int
) -> DataFrame:
    """Add each key's mean count (``level``), batch (``office_id``) and position (``brand``)."""
    key_means = panel.groupBy(KEY).agg(F.avg("cnt").alias("level"))
    position = F.row_number().over(
        Window.partitionBy(OFFICE).orderBy("key_group", "level", KEY)
    )
    return (
        keys.join(key_means, KEY)
        .withColumn(
            "office_id", F.pmod(F.xxhash64(F.lit(SEED), KEY), F.lit(num_batches))
        )
        .withColumn("brand", position)
    )
