"""Jobs that train models on historical data, save them and report holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import forecasts
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.regression import LinearModel, fit_logistic, fit_ridge
from coilwatch.plans import inputs
from coilwatch.session import materialize, resolve_output_dir
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.outputs import write_table

log = logging.getLogger(__name__)


def breakout_success_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split_date: date = forecasts.SPLIT_DATE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """For each close above resistance, predict the probability of a higher close 20 bars later.

    Fits a logistic regression on the four reported metrics, using outcomes known before
    ``split_date``. Writes the coefficients and holdout log loss to ``breakout_model``, along with
    the log loss of a win-rate baseline.
    """
    evaluated_bars = inputs.load_evaluated_bars(spark, data_dir, settings)
    examples = materialize(forecasts.breakout_examples(evaluated_bars, split_date))
    model = fit_logistic(examples.where("is_train"), forecasts.BREAKOUT_FEATURES, "won")
    scores = forecasts.breakout_scores(examples, model, split_date)
    _publish_model(
        model, scores, f"{resolve_output_dir(spark, output_dir)}/breakout_model"
    )
    return examples.select(
        *BAR_KEY, "is_train", "won", model.probability().alias("probability")
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split_date: date = forecasts.SPLIT_DATE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Forecast each equity's next log volume, as a better spike baseline than the mean.

    Fits a single ridge regression on current and mean volume, using bars before ``split_date``.
    Writes the coefficients and holdout error to ``volume_model``, along with the error of a
    mean-volume baseline.
    """
    indicators = inputs.load_equity_indicators(spark, data_dir, settings)
    examples = materialize(forecasts.volume_examples(indicators, split_date))
    model = fit_ridge(examples.where("is_train"), forecasts.VOLUME_FEATURES, "actual")
    scores = forecasts.volume_scores(examples, model, split_date)
    _publish_model(
        model, scores, f"{resolve_output_dir(spark, output_dir)}/volume_model"
    )
    return examples.select(
        *BAR_KEY, "is_train", "actual", model.value().alias("forecast")
    )


def _publish_model(model: LinearModel, scores: DataFrame, model_dir: str) -> None:
    model.save(scores.sparkSession, f"{model_dir}/coefficients")
    log.info(
        "held-out scores: %s",
        write_table(scores, f"{model_dir}/scores").first().asDict(),
    )
