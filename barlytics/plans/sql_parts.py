"""Shared DuckDB common table expressions (CTEs) and fragments used to build each query's SQL equivalent."""

from collections.abc import Iterable

from barlytics.schema import BAR_VALUES, COLUMN_HEADERS, MODEL_INPUTS


def render_per_field(
    template: str, fields: Iterable[str] = BAR_VALUES, separator: str = ", "
) -> str:
    """Render the template per field, substituting ``{field}``, ``{heading}`` and ``{scaled}``, and join the results."""
    return separator.join(
        template.format(
            field=field,
            heading=COLUMN_HEADERS[field],
            scaled=f"{field.removesuffix('_price')}_scaled",
        )
        for field in fields
    )


def close_history(
    window: str, last_row: str = "CURRENT ROW", first_row: str = "4 PRECEDING"
) -> str:
    """Return SQL for the four lag and rolling close features over a ``PARTITION BY ... ORDER BY ...`` clause."""
    frame = f"OVER ({window} ROWS BETWEEN {first_row} AND {last_row})"
    return f"""
    lag(close_price, 1) OVER ({window}) AS close_lag_1,
    lag(close_price, 2) OVER ({window}) AS close_lag_2,
    CASE WHEN count(close_price) {frame} = 5 THEN avg(close_price) {frame} END AS close_mean_5,
    CASE WHEN count(close_price) {frame} = 5 THEN stddev_samp(close_price) {frame} END AS close_std_5"""


def split_by_time(table: str) -> str:
    """Return the ``split`` CTE, which assigns each symbol's latest 20% of rows to the test split."""
    return f"""
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)
                      <= (count(*) OVER (PARTITION BY symbol) + 4) // 5 THEN 'test' ELSE 'train' END AS split_name
  FROM {table}
)"""


def imputed_columns(group_key: str) -> str:
    """Return SQL that imputes null model inputs with their group's training median."""
    return render_per_field(
        f"coalesce({{field}}, {_train_stat_sql('median', group_key)})::DOUBLE AS {{field}}",
        MODEL_INPUTS,
    )


def scaled(group_key: str) -> str:
    """Return SQL that standardizes the model inputs using their group's training statistics."""
    minimum, maximum, mean, std = (
        _train_stat_sql(stat, group_key) for stat in ("min", "max", "avg", "stddev_pop")
    )
    scaled_expr = f"CASE WHEN {minimum} = {maximum} THEN {{field}} - {minimum} ELSE ({{field}} - {mean}) / {std} END"
    return render_per_field(f"{scaled_expr} AS {{scaled}}", MODEL_INPUTS)


def _train_stat_sql(stat: str, group_key: str) -> str:
    return f"{stat}(CASE WHEN split_name = 'train' THEN {{field}}::DOUBLE END) OVER (PARTITION BY {group_key})"


def model_table(bars_table: str = "bars", **frame_bounds: str) -> str:
    """Return the ``model_table`` CTE, which selects the features and label of complete rows."""
    return f"""
model_table AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, volume,
         close_lag_1, close_lag_2, close_mean_5, close_std_5, close_price AS label
  FROM (SELECT *, {close_history(DATE_WINDOW, **frame_bounds)} FROM {bars_table})
  WHERE close_mean_5 IS NOT NULL AND {render_per_field("{field} IS NOT NULL", separator=" AND ")}
)"""


DATE_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
VALUE_COLUMNS = render_per_field("{field}")

# DuckDB can wrongly rule out isnan() based on Parquet statistics, so use isfinite() to detect NaN.
_FINITE_VALUE_COLUMNS = render_per_field(
    "CASE WHEN isfinite({field}) THEN {field} END AS {field}"
)

BARS = f"bars AS (SELECT DISTINCT symbol, trade_date, {_FINITE_VALUE_COLUMNS} FROM daily_bars)"

DELIVERIES = f"""
deliveries AS (
  SELECT DISTINCT delivery_id, fetched_at, symbol, trade_date, {_FINITE_VALUE_COLUMNS}
  FROM bar_feed WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)"""

LATEST_DELIVERIES = f"""{DELIVERIES},
latest AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS n_deliveries FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
)"""

WATCHLIST_PANELS = f"""{BARS},
members AS (
  SELECT DISTINCT watchlist_id, start_date, end_date, upper(trim(entry, ' ')) AS symbol
  FROM (SELECT *, unnest(symbols) AS entry FROM watchlists) WHERE trim(entry, ' ') <> ''
),
asked AS (
  SELECT watchlist_id, bars.* FROM members JOIN bars USING (symbol)
  WHERE coalesce(trade_date >= start_date, true) AND coalesce(trade_date < end_date, true)
),
panels AS (
  SELECT watchlist_id, trade_date, symbol, has_bar IS NOT NULL AS has_bar, {VALUE_COLUMNS}
  FROM members
  JOIN (SELECT DISTINCT watchlist_id, trade_date FROM asked) USING (watchlist_id)
  LEFT JOIN (SELECT *, true AS has_bar FROM bars) USING (symbol, trade_date)
)"""

_FIRST_ENTRY = "list_filter(form_fields, lambda entry: entry.field_name = '{heading}')[1] AS {field}"
_ENTRY_VALUE = "CASE WHEN isfinite(entries.{field}.field_value) THEN entries.{field}.field_value END AS {field}"

REQUEST_INPUTS = f"""
request_inputs AS (
  SELECT DISTINCT request_id, symbol, trade_date,
         {render_per_field(_ENTRY_VALUE, MODEL_INPUTS)},
         concat_ws(',', {render_per_field("CASE WHEN entries.{field} IS NULL THEN '{heading}' END", MODEL_INPUTS)}) AS missing_names
  FROM (SELECT *, {render_per_field(_FIRST_ENTRY, MODEL_INPUTS)} FROM score_requests) AS entries
)"""

PREDICTION_PAIRS = f"""{BARS},
predictions AS (
  SELECT log.*, close_price AS actual
  FROM (SELECT DISTINCT * REPLACE (if(isfinite(predicted), predicted, NULL) AS predicted) FROM prediction_log) AS log
  LEFT JOIN bars USING (symbol, trade_date)
),
pairs AS (SELECT * FROM predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL)"""

MAE = "avg(abs(actual - predicted))"
MSE = "avg(pow(actual - predicted, 2))"
R2_SCORE = f"""CASE WHEN count(*) = 1 THEN NULL
       WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
       ELSE 1 - {MSE} / var_pop(actual) END"""

# Date dimension: one row per day from the first bar to the last, with its five period labels.
CALENDAR = """
span AS (SELECT min(trade_date) AS first_day, max(trade_date) AS last_day FROM daily_bars),
days AS (SELECT unnest(generate_series(first_day - 400, last_day + 400, INTERVAL 1 DAY))::DATE AS day FROM span),
year_ends AS (SELECT max(day) AS business_year_end FROM days WHERE isodow(day) <= 5 GROUP BY year(day)),
quarter_starts AS (
  SELECT min(day) AS business_quarter_start FROM days WHERE isodow(day) <= 5 GROUP BY year(day), quarter(day)
),
calendar AS (
  SELECT day AS trade_date, make_date(year(day), 12, 31) AS year_end, last_day(day) AS month_end,
         date_trunc('quarter', day)::DATE AS quarter_start, business_year_end, business_quarter_start
  FROM days ASOF JOIN year_ends ON day <= business_year_end ASOF JOIN quarter_starts ON day >= business_quarter_start
  WHERE day BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span)
)"""
