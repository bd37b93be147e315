"""Streaming fare prediction using a model trained on historical trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from farefolio.models.fare import FareModel
from farefolio.plans.cleaning import clean_trips
from farefolio.schema import FEED_SCHEMA, PICKUP_TIME
from farefolio.sources.daily_log import DailyLog
from farefolio.sources.feed import parse_messages
from farefolio.streaming.job import StreamJob
from farefolio.workspace import cached

_SCORES_SCHEMA = (
    "message_id bigint, trip_id bigint, received_at timestamp_ntz, "
    "fare_amount double, predicted_fare double"
)


def get_training_trips(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the clean trips picked up before the feed's first day, to avoid data leakage."""
    cutoff_date = feed.agg(to_date(F.min("received_at"))).first()[0]
    return clean_trips(trips).filter(
        col(PICKUP_TIME) < lit(cutoff_date).cast("timestamp_ntz")
    )


class FareScoringJob(StreamJob):
    """Scores every clean message once, with a ``FareModel`` saved before the stream starts."""

    input_schema = FEED_SCHEMA
    parses_text = True

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = FareModel.load(spark, model_path)
        self.scores = DailyLog(
            spark, f"{folder}/scores", _SCORES_SCHEMA, ["message_id"], "received_at"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        predictions = self.model.predict(clean_trips(parse_messages(stream_df)))
        return predictions.select(*self.scores.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.scores.append_unseen(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the actual and predicted fare for every message scored so far."""
        return self.scores.read().drop("trip_id", "received_at")
