"""Column names and table schemas shared across the library."""

SYMBOL = "symbol"
TRADE_DATE = "trade_date"
BAR_KEY = (SYMBOL, TRADE_DATE)
BAR_VALUES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)

# The served model predicts a bar's close from its other five values.
TARGET = "close_price"
MODEL_INPUTS = ("open_price", "high_price", "low_price", "adj_close", "volume")

LABEL = "label"
PREDICTED = "predicted"
SPLIT = "split_name"
TRAIN = "train"
TEST = "test"
FOLD = "fold"

# Maps column names to the labels used in CSV headers and scoring forms.
COLUMN_HEADERS = {
    "symbol": "Symbol",
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# JSON and CSV options that preserve microsecond timestamp precision. The defaults truncate to milliseconds.
EXACT_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

BAR_SCHEMA = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint"
)

TABLE_SCHEMAS = {
    "daily_bars": BAR_SCHEMA,
    "bar_feed": f"delivery_id bigint, fetched_at timestamp, {BAR_SCHEMA}",
    "watchlists": "watchlist_id bigint, list_title string, symbols array<string>, start_date date, end_date date",
    "csv_exports": "export_id bigint, exported_at timestamp, symbol string, train_csv string, test_csv string",
    "score_requests": (
        "request_id bigint, received_at timestamp, symbol string, trade_date date, "
        "form_fields array<struct<field_name: string, field_value: double>>"
    ),
    "prediction_log": (
        "prediction_id bigint, logged_at timestamp, run_id bigint, model_name string, model_order int, "
        "split_name string, symbol string, trade_date date, predicted double"
    ),
}
