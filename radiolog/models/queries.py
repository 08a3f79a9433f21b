"""Model queries over the tables in a data directory.

By default, the most recent weeks of data are held out so that predictions can be evaluated.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions.times import timestamp_literal
from radiolog.models import churn, packet_loss, recommendations, segments, traffic
from radiolog.sources.tables import TABLES_AS_OF, read_table

ONE_WEEK_EARLIER = TABLES_AS_OF - timedelta(weeks=1)
TWO_WEEKS_EARLIER = TABLES_AS_OF - timedelta(weeks=2)


def lossy_call_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEKS_EARLIER
) -> DataFrame:
    """Predict the probability of packet loss for each call from the cutoff onward."""
    return packet_loss.predict_loss(read_table(spark, data_dir, "calls"), cutoff)


def radio_churn_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEKS_EARLIER
) -> DataFrame:
    """Predict the probability that each recently active radio is inactive for the next two weeks."""
    return churn.predict_churn(read_table(spark, data_dir, "calls"), cutoff)


def talkgroup_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEKS_EARLIER
) -> DataFrame:
    """Recommend up to five talkgroups per radio, excluding those it used before the cutoff."""
    train_calls = read_table(spark, data_dir, "calls").where(
        F.col("call_time") < timestamp_literal(cutoff)
    )
    return recommendations.recommend_talkgroups(train_calls)


def bridge_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = ONE_WEEK_EARLIER
) -> DataFrame:
    """Forecast hourly call volume per bridge for the week after the cutoff."""
    return traffic.forecast_week(read_table(spark, data_dir, "calls"), cutoff)


def radio_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster radios into four usage segments."""
    return segments.usage_segments(read_table(spark, data_dir, "calls"))
