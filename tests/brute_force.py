"""Reference pandas and NumPy implementations of the library's computations, written for clarity rather than speed."""

import math

import numpy as np
import pandas as pd

from tests.support import KEY

INPUTS = ["open_price", "high_price", "low_price", "adj_close", "volume"]
FORM_FIELD_NAMES = ["Open", "High", "Low", "Adj Close", "Volume"]
FEATURES = ["open_price", "high_price", "low_price", "volume"]
FEATURES += ["close_lag_1", "close_lag_2", "close_mean_5", "close_std_5"]
TRAINING_PERIOD = ("2020-01-01", "2024-05-31")
STUDY = ("2020-01-01", "2023-12-31")


def bars(data_dir, period=("1900-01-01", "2100-01-01")):
    df = pd.read_parquet(f"{data_dir}/daily_bars.parquet").drop_duplicates(KEY)
    return df[df.trade_date.astype(str).between(*period)].sort_values(
        KEY, ignore_index=True
    )


def deliveries(data_dir):
    df = (
        pd.read_parquet(f"{data_dir}/bar_feed.parquet")
        .drop_duplicates("delivery_id")
        .dropna(subset=KEY)
    )
    return df.sort_values([*KEY, "fetched_at", "delivery_id"], ignore_index=True)


def read_requests(data_dir):
    """Read deduplicated requests with their input columns and a ``complete`` flag for forms with every field."""
    df = pd.read_parquet(f"{data_dir}/score_requests.parquet").drop_duplicates(
        "request_id", ignore_index=True
    )
    forms = [
        (
            {}
            if fields is None
            else {
                entry["field_name"]: entry["field_value"]
                for entry in fields[::-1]
                if entry
            }
        )
        for fields in df.form_fields
    ]
    df[INPUTS] = np.array(
        [[form.get(name) for name in FORM_FIELD_NAMES] for form in forms], float
    )
    return df.assign(
        complete=[all(name in form for name in FORM_FIELD_NAMES) for form in forms]
    )


def split_by_time(df):
    by_symbol = df.groupby("symbol")
    is_test = by_symbol.cumcount(ascending=False) < np.ceil(
        by_symbol.trade_date.transform("size") / 5
    )
    return df.assign(split_name=np.where(is_test, "test", "train"))


def split_model_table(df, past_only=False):
    closes = np.column_stack(
        [df.groupby("symbol").close_price.shift(n + past_only) for n in range(5)]
    )
    features_df = df.assign(
        close_lag_1=closes[:, 1 - past_only],
        close_lag_2=closes[:, 2 - past_only],
        close_mean_5=closes[:, ::-1].sum(axis=1) / 5,
        close_std_5=(closes - closes[:, :1]).std(axis=1, ddof=1),
        label=df.close_price,
    )
    return split_by_time(features_df.dropna(ignore_index=True))


def parts(df):
    return df[df.split_name == "train"], df[df.split_name == "test"]


def r2(actual, predicted):
    actual = np.asarray(actual)
    return (
        1 - np.mean((actual - np.asarray(predicted)) ** 2) / actual.var()
        if np.ptp(actual)
        else math.nan
    )


def errors(actual, predicted):
    residuals = np.asarray(actual) - np.asarray(predicted)
    return {
        "mae": np.abs(residuals).mean(),
        "rmse": np.sqrt((residuals**2).mean()),
        "r2": r2(actual, predicted),
    }


def fit_scaler(train_df):
    """Return a function that imputes and standardizes the inputs using training set statistics."""
    medians = (
        train_df[INPUTS]
        .astype(float)
        .apply(lambda values: values.median() if values.count() else math.nan)
    )
    imputed = train_df[INPUTS].fillna(medians)
    is_constant = imputed.min() == imputed.max()
    mean = imputed.mean().mask(is_constant, imputed.min())
    scale = imputed.std(ddof=0).mask(is_constant, 1)
    return lambda df: (df[INPUTS].fillna(medians) - mean) / scale


def fit_least_squares(x, y):
    """Return the intercept and the minimum-norm least-squares slopes."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    x_centered = (x - x[0]) - (x - x[0]).mean(axis=0)
    y_centered = (y - y[0]) - (y - y[0]).mean()
    # Rescale volume to avoid losing precision. It is not collinear with any price, so the solution is unchanged.
    scale = np.where(
        np.abs(x_centered).max(axis=0) > 1e4, np.abs(x_centered).max(axis=0), 1
    )
    slopes = np.linalg.lstsq(x_centered / scale, y_centered, rcond=1e-12)[0] / scale
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def predict_linear(x, y, new_x):
    intercept, slopes = fit_least_squares(x, y)
    return intercept + np.asarray(new_x, float) @ slopes


def predict_with_serving_model(train_df, df):
    scaler = fit_scaler(train_df)
    usable_cols = train_df[INPUTS].dropna(axis=1, how="all").columns
    return predict_linear(
        scaler(train_df)[usable_cols], train_df.close_price, scaler(df)[usable_cols]
    )


def nearest(points, queries, k=5):
    """Return the indices and distances of each query's k nearest neighbors, breaking ties by lowest index."""
    points, indices, distances = np.asarray(points, float), [], []
    for query in np.asarray(queries, float):
        squared_distances = sum(
            (points[:, axis] - query[axis]) ** 2 for axis in range(len(query))
        )
        indices.append(np.argsort(squared_distances, kind="stable")[:k])
        distances.append(np.sqrt(squared_distances[indices[-1]]))
    return np.array(indices), np.array(distances)


def predict_knn(train_df, df):
    sorted_train_df = train_df.sort_values(["trade_date", "symbol"])
    return sorted_train_df.label.to_numpy()[
        nearest(sorted_train_df[FEATURES], df[FEATURES])[0]
    ].mean(axis=1)


def loss(y, criterion, l2=0.0):
    if criterion == "absolute_error":
        return np.abs(y - np.median(y)).sum()
    if criterion == "poisson":
        return -y.sum() * math.log(y.mean()) if y.sum() > 0 else math.inf
    return -(y.sum() ** 2) / (len(y) + l2)


def find_best_split(x, y, criterion, l2=0.0):
    """Return the best split's loss and left-child mask. The mask is ``None`` if no split reduces the loss."""
    best = loss(y, criterion, l2), None
    for values in x.T:
        for threshold in np.unique(values)[:-1]:
            left_mask = values <= threshold
            if (
                split_loss := loss(y[left_mask], criterion, l2)
                + loss(y[~left_mask], criterion, l2)
            ) < best[0] - 1e-9:
                best = split_loss, left_mask
    return best


def fit_predict_tree(x, y, depth, criterion="squared_error", l2=0.0):
    """Fit a regression tree and return its prediction for each training row."""
    left_mask = find_best_split(x, y, criterion, l2)[1] if depth else None
    fitted = np.full(
        len(y),
        np.median(y) if criterion == "absolute_error" else y.sum() / (len(y) + l2),
    )
    if left_mask is not None:
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_predict_tree(x[mask], y[mask], depth - 1, criterion, l2)
    return fitted


def build_exact_tree(x, y, path="T", max_depth=math.inf):
    """Return each node's path, size, mean, feature and threshold, evaluating all midpoints in tie-breaking order."""
    splits, shifted = [], y - y.min()
    for feature in (
        range(x.shape[1]) if shifted.any() and len(path) <= max_depth else ()
    ):
        values, bins = np.unique(x[:, feature], return_inverse=True)
        n_left = np.bincount(bins).cumsum()[:-1]
        sum_left = np.bincount(bins, shifted - shifted.mean()).cumsum()[:-1]
        gains = sum_left**2 / n_left + sum_left**2 / (len(y) - n_left)
        splits += zip(
            gains.tolist(),
            [feature] * len(gains),
            ((values[:-1] + values[1:]) / 2).tolist(),
        )
    if not splits:
        return [(path, len(y), y.mean(), None, None)]
    min_gain = max(splits)[0] - 1e-9 * shifted.var() * len(y)
    _, feature, threshold = next(split for split in splits if split[0] >= min_gain)
    masks = {"L": x[:, feature] <= threshold, "R": x[:, feature] > threshold}
    descendants = [
        node
        for side, mask in masks.items()
        for node in build_exact_tree(x[mask], y[mask], path + side, max_depth)
    ]
    return [(path, len(y), y.mean(), feature, threshold), *descendants]


def fit_predict_boosted_trees(x, y, n_trees, depth, learning_rate, l2=0.0):
    fitted = np.full(len(y), y.mean())
    for _ in range(n_trees):
        fitted += learning_rate * fit_predict_tree(x, y - fitted, depth, l2=l2)
    return fitted


def adf(values):
    """Run the augmented Dickey-Fuller test, fitting a separate regression for each lag."""
    y = np.asarray(values, float)
    n, diffs = len(y), np.diff(y)
    untestable = {
        "used_lag": None,
        "n_obs": None,
        "statistic": None,
        "p_value": None,
        "verdict": "untestable",
    }
    if n < 4:
        return untestable
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lag, start):
        steps = np.arange(start, n - 1)
        lagged_diffs = [diffs[steps - offset] for offset in range(1, lag + 1)]
        design = np.column_stack([np.ones(len(steps)), y[steps] - y[0], *lagged_diffs])
        coefficients = np.linalg.lstsq(design, diffs[steps])[0]
        return design, coefficients, np.sum((diffs[steps] - design @ coefficients) ** 2)

    design, _, squared_error = fit_ols(max_lag, max_lag)
    tolerance = 1e-11 * np.abs(y).max()
    if (
        np.linalg.matrix_rank(design, tol=tolerance) < max_lag + 2
        or math.sqrt(squared_error) <= tolerance
    ):
        return untestable
    n_obs = len(design)
    lag = min(
        range(max_lag + 1),
        key=lambda p: n_obs * math.log(fit_ols(p, max_lag)[2] / n_obs) + 2 * p,
    )
    design, coefficients, squared_error = fit_ols(lag, lag)
    tau = coefficients[1] / math.sqrt(
        squared_error / (len(design) - lag - 2) * np.sum(np.linalg.pinv(design)[1] ** 2)
    )
    if tau <= -1.61:
        z = 2.1659 + 1.4412 * tau + 0.038269 * tau**2
    else:
        z = 1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3
    p_value = (
        0.0
        if tau < -18.83
        else 1.0 if tau > 2.74 else (1 + math.erf(z / math.sqrt(2))) / 2
    )
    verdict = "stationary" if p_value <= 0.05 else "non-stationary"
    return {
        "used_lag": lag,
        "n_obs": len(design),
        "statistic": tau,
        "p_value": p_value,
        "verdict": verdict,
    }
