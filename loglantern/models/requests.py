"""Per-request models of error probability and latency.

Both models use only a request's timestamp, endpoint, method and client. Endpoints are normalized
to routes, so predictions generalize to paths with unseen ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, substring_index

from loglantern.functions.addresses import extract_route
from loglantern.functions.metrics import all_not_null
from loglantern.functions.times import hour_of_day
from loglantern.models.effects import IDENTITY, LOGIT, fit_effects
from loglantern.models.holdout import hold_out_last_week
from loglantern.operators.latency import filter_valid_latencies
from loglantern.operators.records import flag_errors

_REQUEST_COLUMNS = ["timestamp", "endpoint", "method", "client_ip"]


def predict_request_errors(logs: DataFrame) -> DataFrame:
    """Predict `error_probability` for the last week's requests, training on earlier ones."""
    split = hold_out_last_week(flag_errors(logs.filter(all_not_null("status_code"))))
    levels = [["section"], ["route"], ["client_ip"]]
    is_error = col("is_error")
    model = fit_effects(
        _with_features(split.train), is_error, levels, LOGIT, prior_requests=20
    )
    scored = model.predict(_with_features(split.test))
    return scored.select(
        *_REQUEST_COLUMNS, "is_error", col("expected").alias("error_probability")
    )


def predict_response_time(logs: DataFrame) -> DataFrame:
    """Predict latency as `predicted_ms` for the last week's requests, training on earlier ones.

    The model is fitted on log latency, so it predicts a typical request and is robust to
    occasional timeouts.
    """
    split = hold_out_last_week(filter_valid_latencies(logs))
    levels = [["section"], ["route", "method"], ["hour"]]
    log_latency = log1p("response_time_ms")
    model = fit_effects(
        _with_features(split.train), log_latency, levels, IDENTITY, prior_requests=3
    )
    predicted_ms = greatest(expm1("expected"), lit(0.0))
    scored = model.predict(_with_features(split.test))
    return scored.select(
        *_REQUEST_COLUMNS, "response_time_ms", predicted_ms.alias("predicted_ms")
    )


def _with_features(logs: DataFrame) -> DataFrame:
    """Add the features `route`, `section` (the route's first segment) and `hour` (of day)."""
    with_route = logs.withColumns({"route": extract_route(), "hour": hour_of_day()})
    return with_route.withColumn("section", substring_index("route", "/", 2))
