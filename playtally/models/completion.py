"""Watch completion prediction from features available when a play starts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from playtally.functions.numbers import clip, weighted_mean
from playtally.functions.times import timestamp_ntz_lit
from playtally.operators.joins import Weighed, salted_join
from playtally.sources.workspace import materialize

# Prior strength per factor: the play count at which a level's effect is shrunk by half.
PRIOR_PLAYS = {"device": 20, "movie_id": 8, "user_id": 5}
DEFAULT_COMPLETION = 0.5


@dataclass(frozen=True)
class CompletionModel:
    """An additive model: mean completion plus device, title and viewer effects.

    Effects are stored as tables so the model scales to one row per user. Unseen levels have an
    effect of zero.
    """

    mean: float
    effects: dict[str, Weighed]

    @classmethod
    def fit(cls, plays: DataFrame) -> "CompletionModel":
        """Fit each factor to the residuals of the previous ones, in two passes over the plays."""
        device_movie_stats = materialize(
            plays.groupBy("device", "movie_id").agg(
                count("*").alias("plays"),
                avg("watch_completion").alias("watch_completion"),
            )
        )
        mean = device_movie_stats.agg(
            weighted_mean(col("watch_completion"), col("plays"))
        ).first()[0]
        return (
            cls(DEFAULT_COMPLETION if mean is None else mean, {})
            ._with_effect("device", device_movie_stats)
            ._with_effect("movie_id", device_movie_stats)
            ._with_effect("user_id", plays.withColumn("plays", lit(1)))
        )

    def predict(self, plays: DataFrame) -> DataFrame:
        """Add ``predicted_completion``, clipped to [0, 1]."""
        prediction = clip(col("estimate"), 0.0, 1.0).alias("predicted_completion")
        return self._with_estimate(plays).select(*plays.columns, prediction)

    def _with_effect(self, factor: str, train_df: DataFrame) -> "CompletionModel":
        """Add each level's mean residual as its effect, shrunk towards 0 when ``plays`` is low."""
        residual = (col("watch_completion") - col("estimate")) * col("plays")
        effect = (
            self._with_estimate(train_df)
            .groupBy(factor)
            .agg(
                (F.sum(residual) / (F.sum("plays") + PRIOR_PLAYS[factor])).alias(
                    "effect"
                )
            )
        )
        return CompletionModel(self.mean, self.effects | {factor: Weighed.of(effect)})

    def _with_estimate(self, plays: DataFrame) -> DataFrame:
        df = plays.withColumn("estimate", lit(self.mean))
        for factor, effect in self.effects.items():
            if effect.fits:
                df = df.join(effect.lookup, factor, "left")
            else:
                df = salted_join(df, effect.lookup, [factor], "left")
            estimate = col("estimate") + zeroifnull("effect")
            df = df.withColumn("estimate", estimate).drop("effect")
        return df


def predict_completion(watch_summary: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on plays before ``cutoff`` and predict completion for plays at or after it."""
    plays = watch_summary.filter(col("watch_completion").isNotNull()).select(
        "user_id", "movie_id", "device", "timestamp", "watch_completion"
    )
    before_cutoff = col("timestamp") < timestamp_ntz_lit(cutoff)
    return CompletionModel.fit(plays.filter(before_cutoff)).predict(
        plays.filter(~before_cutoff)
    )
