"""Test sketches and models against exact computations, simple baselines and synthetic data with known structure."""

import itertools
import statistics
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from wickmill.audits.traffic import distinct_coverage
from wickmill.models.anomalies import score_minutes
from wickmill.models.factor import fit_leading_factor
from wickmill.models.forecast import classify_direction, forecast_range_variance
from wickmill.models.garch import fit_garch
from wickmill.models.regimes import cluster_regimes
from wickmill.plans import audits, inputs_sql, models, research

SERIES = ["market", "symbol"]
KEY = [*SERIES, "timestamp"]


def bars_from_returns(returns: np.ndarray, step: int = 3600) -> pd.DataFrame:
    """Build synthetic bars with one series per column of returns and a gap for each NaN."""
    bars = (
        pd.DataFrame(returns)
        .stack()
        .rename("r")
        .rename_axis(["slot", "column"])
        .reset_index()
    )
    bars = bars.assign(
        market="spot", symbol=bars["column"].astype(str), timestamp=bars["slot"] * step
    )
    return bars.assign(
        op=1.0,
        cl=np.exp(bars["r"]),
        twap=1.0,
        volume=1.0,
        buy_volume=0.5,
        ln_hi_lo_mean=0.01,
    )


def with_next_value(bars: pd.DataFrame, column: str) -> pd.DataFrame:
    next_values = (
        bars[[*KEY, column]]
        .assign(timestamp=bars["timestamp"] - 3600)
        .rename(columns={column: "next"})
    )
    return bars.merge(next_values, on=KEY)


def split(
    examples: pd.DataFrame, predictions: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split examples by time into a training set and a test set joined to its predictions."""
    elapsed = examples["timestamp"] - examples["timestamp"].min()
    test = examples[5 * elapsed >= 4 * elapsed.max()]
    scored = test.merge(predictions, on=KEY)
    assert len(scored) == len(test) == len(predictions) >= 100
    return examples.drop(test.index), scored


def design_matrix(rows: pd.DataFrame, *columns: str) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(columns)]])


def assert_quantiles(values: pd.Series, estimates: dict[float, float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        nearest = values.iloc[(values - estimate).abs().argmin()]
        assert estimate == pytest.approx(nearest, rel=1e-12)
        assert (values < nearest).sum() <= (quantile + 0.002) * len(values) + 1
        assert (values <= nearest).sum() >= (quantile - 0.002) * len(values) - 1


def test_range_quantiles_are_within_rank_error(spark, data_dir):
    ranges_sql = f"SELECT market, symbol, ln(hi / lo) AS x FROM {inputs_sql.LATEST_MINUTES} WHERE hi >= lo AND lo > 0"
    groups = dict(list(run_sql(data_dir, ranges_sql).groupby(SERIES)["x"]))
    for row in research.approx_range_quantiles(spark, data_dir).collect():
        values = groups.pop((row.market, row.symbol))
        assert row.minutes == len(values)
        assert_quantiles(values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not groups


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    latency_sql = f"""SELECT market, received_ms // 3600000 * 3600 AS hour_start, received_ms - sent_ms AS x
                 FROM {inputs_sql.LIVE_MINUTES} WHERE sent_ms IS NOT NULL"""
    groups = dict(
        list(run_sql(data_dir, latency_sql).groupby(["market", "hour_start"])["x"])
    )
    for row in audits.approx_feed_latency(spark, data_dir).collect():
        values = groups.pop((row.market, row.hour_start))
        assert (row.messages, row.max_ms) == (len(values), values.max())
        assert_quantiles(values, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms})
    assert not groups


def assert_coverage(result, arrivals: pd.DataFrame) -> None:
    groups = {
        (market, period, start): rows
        for period in (3600, 86400)
        for (market, start), rows in arrivals.groupby(
            ["market", arrivals["timestamp"] // period * period]
        )
    }
    for row in result.collect():
        rows = groups.pop(row[:3])
        assert row.arrivals == len(rows)
        assert (
            row.symbols == pytest.approx(rows["symbol"].nunique(), rel=0.05, abs=2)
            and row.symbols >= 1
        )
        assert row.minutes == pytest.approx(
            len(rows.drop_duplicates()), rel=0.05, abs=2
        )
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    arrivals = run_sql(data_dir, "SELECT market, symbol, timestamp FROM minute_bars")
    assert_coverage(audits.approx_distinct_coverage(spark, data_dir), arrivals)


def test_distinct_counts_stay_accurate_at_high_cardinality(spark):
    arrivals_df = spark.range(400_000).selectExpr(
        "'spot' market", "string(id % 50021) symbol", "id div 20 timestamp"
    )
    assert_coverage(distinct_coverage(arrivals_df), arrivals_df.toPandas())


def assert_leading_factor(result, bars: pd.DataFrame) -> None:
    result = result.toPandas().set_index(SERIES).sort_index()
    for market, rows in bars.groupby("market"):
        returns = rows.pivot(index="timestamp", columns="symbol", values="r")
        returns = returns.loc[:, (returns.count() >= 24) & (returns.nunique() > 1)]
        centred = (returns - returns.mean()).fillna(0)
        matrix = (centred / np.sqrt((centred**2).sum())).to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
        assert list(result.loc[market].index) == list(returns.columns)
        expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        np.testing.assert_allclose(result.loc[market, "loading"], expected, atol=1e-5)
        np.testing.assert_allclose(
            result.loc[market, "explained_share"],
            eigenvalues[-1] / len(eigenvalues),
            rtol=1e-9,
        )


def test_leading_factor_matches_dense_eigendecomposition(spark, data_dir):
    bars = run_sql(data_dir, f"FROM {inputs_sql.HOURLY_BARS}")
    assert_leading_factor(models.leading_return_factor(spark, data_dir), bars)


@pytest.mark.parametrize("hours, series", [(300, 150), (110, 260)])
def test_leading_factor_converges_on_tall_and_wide_noise_matrices(spark, hours, series):
    rng = np.random.default_rng(2)
    bars = bars_from_returns(
        np.where(
            rng.random((hours, series)) < 0.1,
            np.nan,
            rng.normal(0, 0.01, (hours, series)),
        )
    )
    assert_leading_factor(fit_leading_factor(spark.createDataFrame(bars)), bars)


@pytest.mark.parametrize("gap", [0.02, 0.003])
def test_leading_factor_separates_close_eigenvalues_and_leaves_one_scratch_table(
    spark, gap
):
    rng = np.random.default_rng(7)
    basis = np.linalg.qr(
        np.column_stack([np.ones(260), rng.normal(size=(260, 240))])
    ).Q[:, 1:]
    # Build mutually uncorrelated pairs of series, each with eigenvalues 1 + correlation and 1 - correlation.
    correlations = np.array([0.8, *np.linspace(1.8 * (1 - gap) - 1, 0, 119)])
    paired_series = (
        correlations * basis[:, :120] + np.sqrt(1 - correlations**2) * basis[:, 120:]
    )
    bars = bars_from_returns(0.1 * np.hstack([basis[:, :120], paired_series]))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    assert_leading_factor(fit_leading_factor(spark.createDataFrame(bars)), bars)
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_volatility_forecast_mse_is_comparable_to_linear_baseline(spark, data_dir):
    bars = run_sql(
        data_dir,
        f"""SELECT *, avg(x) OVER (PARTITION BY market, symbol ORDER BY timestamp RANGE 86399 PRECEDING) AS day_mean
            FROM (SELECT *, ln(ln_hi_lo_sqr_mean) AS x FROM {inputs_sql.latest_loaded_bars("stored_bars_1h")}
                  WHERE isfinite(ln_hi_lo_sqr_mean) AND ln_hi_lo_sqr_mean > 0)""",
    )
    train, test = split(
        with_next_value(bars, "x"),
        models.volatility_forecast(spark, data_dir).toPandas(),
    )
    baseline = (
        design_matrix(test, "x", "day_mean")
        @ np.linalg.lstsq(design_matrix(train, "x", "day_mean"), train["next"])[0]
    )
    np.testing.assert_allclose(test["actual"], test["next"])
    assert np.mean((test["predicted"] - test["next"]) ** 2) <= 1.05 * np.mean(
        (baseline - test["next"]) ** 2
    )


def build_return_examples(data_dir: str) -> pd.DataFrame:
    bars = run_sql(
        data_dir,
        f"SELECT *, buy_volume / volume AS share FROM {inputs_sql.HOURLY_BARS}",
    )
    return with_next_value(bars, "r").query("volume > 0")


def log_loss(labels: pd.Series, probability: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels, probability, 1 - probability)))


def test_direction_classifier_log_loss_is_comparable_to_logistic_baseline(
    spark, data_dir
):
    train, test = split(
        build_return_examples(data_dir),
        models.direction_classifier(spark, data_dir).toPandas(),
    )
    features = design_matrix(train, "share")
    weights = np.zeros(2)
    for _ in range(20):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ ((train["next"] > 0).to_numpy() - fitted)
        weights += np.linalg.solve(
            features.T * fitted * (1 - fitted) @ features, gradient
        )
    baseline = 1 / (1 + np.exp(-design_matrix(test, "share") @ weights))
    assert test["rose"].equals(test["next"] > 0)
    assert test["probability"].between(0, 1, inclusive="neither").all()
    assert (
        log_loss(test["rose"], test["probability"])
        <= log_loss(test["rose"], baseline) + 0.01
    )


def test_direction_classifier_learns_synthetic_momentum(spark):
    returns = np.random.default_rng(3).normal(0, 0.01, (200, 10))
    for hour in range(1, len(returns)):
        returns[hour] += 0.8 * returns[hour - 1]
    scored = classify_direction(
        spark.createDataFrame(bars_from_returns(returns))
    ).toPandas()
    momentum = returns[scored["timestamp"] // 3600, scored["symbol"].astype(int)]
    true_probability = np.vectorize(statistics.NormalDist(0, 0.01).cdf)(0.8 * momentum)
    assert (
        log_loss(scored["rose"], scored["probability"])
        < log_loss(scored["rose"], true_probability) + 0.02
        < np.log(2) - 0.1
    )


def test_direction_classifier_handles_all_positive_labels(spark):
    scored = classify_direction(
        spark.createDataFrame(bars_from_returns(np.full((30, 2), 0.01)))
    ).toPandas()
    assert (
        len(scored) and scored["probability"].between(0.5, 1, inclusive="neither").all()
    )


@pytest.mark.parametrize("model", [classify_direction, forecast_range_variance])
def test_forecasts_have_no_lookahead_bias(spark, model):
    rng = np.random.default_rng(4)
    bars = bars_from_returns(rng.normal(0, 0.01, (101, 4)))
    bars = bars.assign(
        buy_volume=rng.random(len(bars)), ln_hi_lo_sqr_mean=rng.random(len(bars))
    )
    perturbed = bars.copy()
    perturbed.loc[
        perturbed["slot"] > 85, ["cl", "buy_volume", "ln_hi_lo_sqr_mean"]
    ] *= 0.5
    before, after = (
        model(spark.createDataFrame(rows))
        .where(f"timestamp <= {85 * 3600}")
        .toPandas()
        .sort_values(KEY)
        .iloc[:, -1]
        for rows in (bars, perturbed)
    )
    assert len(before) == 24
    np.testing.assert_allclose(before, after, rtol=1e-6)


def test_walk_forward_matches_daily_ridge_regression(spark, data_dir):
    examples = build_return_examples(data_dir)
    examples = examples.assign(
        day=examples["timestamp"] // 86400,
        y=100 * examples["next"],
        a=100 * examples["r"],
    )
    examples = examples.assign(
        b=2 * examples["share"] - 1, c=100 * examples["ln_hi_lo_mean"]
    )
    daily_predictions = []
    for (market, day), rows in examples.groupby(["market", "day"]):
        train = examples[
            (examples["market"] == market) & examples["day"].between(day - 7, day - 1)
        ]
        if len(train) >= 10:
            features = design_matrix(train, "a", "b", "c")
            weights = np.linalg.solve(
                features.T @ features + np.diag([0, 1, 1, 1]), features.T @ train["y"]
            )
            daily_predictions.append(
                rows.assign(
                    size=len(train), fitted=design_matrix(rows, "a", "b", "c") @ weights
                )
            )
    expected = pd.concat(daily_predictions).sort_values(KEY)
    result = models.walk_forward_returns(spark, data_dir).toPandas().sort_values(KEY)
    assert result[KEY].to_numpy().tolist() == expected[KEY].to_numpy().tolist()
    np.testing.assert_allclose(
        result.iloc[:, 3:], expected[["size", "y", "fitted"]], atol=1e-7
    )


def garch_likelihood(
    squared_returns: np.ndarray, omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    variance = squared_returns.mean()
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= 0.5 * (
            np.log(2 * np.pi * variance) + squared_return / variance
        )
        variance = omega + alpha * squared_return + beta * variance
    return log_likelihood, np.sqrt(variance)


def test_garch_fit_is_consistent_and_no_worse_than_baseline_grid(spark, data_dir):
    bars = run_sql(data_dir, f"FROM {inputs_sql.FIVE_MINUTE_BARS} ORDER BY timestamp")
    series = {
        key: r.to_numpy() ** 2
        for key, r in bars.groupby(SERIES)["r"]
        if len(r) >= 30 and r.any()
    }
    baseline_grid = [
        (a, b)
        for a, b in itertools.product((0, 0.02, 0.05, 0.1), (0, 0.7, 0.85, 0.93))
        if a + b < 1
    ]
    for fit in models.garch_volatility_fit(spark, data_dir).collect():
        squared_returns = series.pop((fit.market, fit.symbol))
        assert fit.bars == len(squared_returns)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        assert fit[-2:] == pytest.approx(
            garch_likelihood(squared_returns, fit.omega, fit.alpha, fit.beta), rel=1e-9
        )
        best_baseline = max(
            garch_likelihood(
                squared_returns, squared_returns.mean() * (1 - a - b), a, b
            )[0]
            for a, b in baseline_grid
        )
        assert fit.log_likelihood >= best_baseline - 1e-6
    assert not series


def test_garch_fit_recovers_true_parameters(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(5).normal(size=20_000):
        returns.append(shock * np.sqrt(variance))
        variance = 5e-6 + 0.13 * returns[-1] ** 2 + 0.82 * variance
    fit = fit_garch(
        spark.createDataFrame(bars_from_returns(np.array(returns), step=300)),
        refinements=2,
    ).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.13, 0.82), abs=0.02)
    assert fit[-2:] == pytest.approx(
        garch_likelihood(np.square(returns), fit.omega, fit.alpha, fit.beta), rel=1e-9
    )


def test_regime_clusters_converge_with_lower_inertia_than_quadrant_baseline(
    spark, data_dir
):
    bars = run_sql(
        data_dir,
        f"""SELECT market, symbol, timestamp, ln_hi_lo_mean AS a, abs(r) AS b, buy_volume / volume AS c
            FROM {inputs_sql.HOURLY_BARS} WHERE volume > 0""",
    )
    bars = bars.merge(
        models.market_regime_clusters(spark, data_dir).toPandas(),
        "outer",
        KEY,
        validate="1:1",
    )
    points = (bars[list("abc")] - bars[list("abc")].mean()) / bars[list("abc")].std(
        ddof=0
    )
    centroids = points.groupby(bars["regime"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3] and centroids["a"].is_monotonic_increasing
    )
    np.testing.assert_allclose(
        bars["distance"], distances[bars.index, bars["regime"]], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == bars["regime"]) >= 0.98
    quadrant_means = points.groupby([points["a"] > 0, points["c"] > 0]).transform(
        "mean"
    )
    assert (bars["distance"] ** 2).sum() <= (
        (points - quadrant_means) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("moves, regimes", [([1], 1), ([1, 2], 2), ([1, 2, 3, 40], 4)])
def test_regime_count_is_limited_by_distinct_bars(spark, moves, regimes):
    bars = bars_from_returns(np.array(50 * moves[:1] + moves) / 100)
    result = cluster_regimes(spark.createDataFrame(bars)).toPandas()
    assert sorted(result["regime"].unique()) == list(range(regimes))
    assert result["distance"].max() < 1e-9


def test_every_minute_has_finite_anomaly_score(spark, data_dir):
    scores = models.minute_anomaly_scores(spark, data_dir).toPandas()
    minutes = run_sql(
        data_dir, "SELECT DISTINCT market, symbol, timestamp FROM minute_bars"
    )
    assert (
        len(scores.merge(minutes, on=KEY, validate="1:1"))
        == len(minutes)
        == len(scores)
    )
    assert np.isfinite(scores["anomaly_score"]).all()
    assert 0 < scores["is_unusual"].mean() < 0.1


def test_idle_minutes_are_not_flagged_as_anomalies(spark, recorded):
    scores = models.minute_anomaly_scores(spark, recorded).toPandas()
    assert (
        scores["is_idle"].any() and not (scores["is_idle"] & scores["is_unusual"]).any()
    )
    assert scores["is_unusual"].mean() < 0.02


def test_anomaly_scores_flag_rule_based_audit_findings(spark, recorded):
    scores = models.minute_anomaly_scores(spark, recorded).toPandas()
    violations_df = audits.audit_minute_rules(spark, recorded).where(
        "broken_rule != 'missing_value'"
    )
    for findings_df in (violations_df, audits.audit_price_spikes(spark, recorded)):
        assert findings_df.toPandas().merge(scores, on=KEY)["is_unusual"].mean() >= 0.9


def test_anomaly_scores_are_multivariate_and_per_series(spark):
    rng = np.random.default_rng(6)
    activity = rng.normal(size=2000)
    calm_bars = pd.DataFrame(
        {
            "market": "spot",
            "symbol": "calm",
            "timestamp": np.arange(2000) * 60,
            "op": 1.0,
            "lo": 1.0,
        }
    )
    calm_bars["cl"] = np.exp(rng.normal(0, 0.001, 2000))
    calm_bars["hi"] = np.exp((0.1 + 0.01 * activity) ** 3)
    calm_bars["volume"] = np.exp(8 + activity + rng.normal(0, 0.3, 2000))
    calm_bars.loc[10, "cl"] = 1.02
    calm_bars.loc[20, ["hi", "volume"]] = np.exp(0.12**3), np.exp(6)
    calm_bars["buy_volume"] = calm_bars["volume"] * rng.normal(0.5, 0.05, 2000)
    calm_bars.loc[30, ["buy_volume", "cl"]] = 0.0, None
    volatile_bars = calm_bars.assign(
        symbol="wild", cl=np.exp(rng.normal(0, 0.02, 2000))
    ).drop([20, 30])
    scores = score_minutes(
        spark.createDataFrame(pd.concat([calm_bars, volatile_bars]))
    ).toPandas()
    top_anomalies = scores.nlargest(3, "anomaly_score").sort_values("timestamp")
    assert top_anomalies[["symbol", "timestamp"]].to_numpy().tolist() == [
        ["calm", 600],
        ["calm", 1200],
        ["calm", 1800],
    ]
    assert top_anomalies["is_unusual"].all() and scores["is_unusual"].sum() <= 6
    assert list(top_anomalies["leading_feature"].iloc[[0, 2]]) == [
        "price_move",
        "taker_share",
    ]
    assert list(top_anomalies["features_used"]) == [4, 4, 3]
