"""Job settings, their defaults, and loading from TOML or JSON config files."""

import json
import operator
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, is_dataclass
from datetime import date
from functools import reduce
from pathlib import Path

BASELINE = "baseline"
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
MODEL_NAMES = (BASELINE, LOGISTIC_REGRESSION, RANDOM_FOREST)
ALL_MODELS = "all"

# On-demand instance prices in US dollars per hour.
HOURLY_RATES_USD = {"t3_medium": 0.0418, "t3_large": 0.0835}

# Columns derived from future bars. Using them as model inputs would cause target leakage.
LOOK_AHEAD_COLUMNS = ("future_return", "future_close", "label", "label_date")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def check_model_inputs(columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if the model inputs are empty or include a look-ahead column."""
    leaky_columns = [name for name in columns if name.lower() in LOOK_AHEAD_COLUMNS]
    _require(
        not leaky_columns,
        f"Model inputs must not look ahead: {', '.join(leaky_columns)}",
    )
    _require(len(columns) > 0, "A model needs at least one input")


def check_model_name(name: str, valid_names: Sequence[str] = MODEL_NAMES) -> None:
    """Raise ``ValueError`` if ``name`` is not in ``valid_names``."""
    _require(
        name in valid_names,
        f"Unknown model {name!r}; use one of {', '.join(valid_names)}",
    )


def resolve_model_names(choice: str) -> tuple[str, ...]:
    """Resolve a model name, or ``all``, to a tuple of model names."""
    check_model_name(choice, (*MODEL_NAMES, ALL_MODELS))
    return MODEL_NAMES if choice == ALL_MODELS else (choice,)


@dataclass(frozen=True)
class FeatureSettings:
    """Window sizes, lags and horizon, all measured in bars rather than calendar days.

    ``trend_windows`` selects the fast and slow moving averages of the trend rule, defaulting to the
    shortest and longest. With ``full_windows``, a rolling value is null until its window is
    complete. With ``null_unknown_labels``, a bar with no future data gets a null label instead of 0.
    """

    moving_averages: tuple[int, ...] = (5, 10, 20)
    volatility_window: int = 20
    return_lags: tuple[int, ...] = (1, 2, 3, 5)
    horizon: int = 1
    trend_windows: tuple[int, int] | None = None
    full_windows: bool = False
    null_unknown_labels: bool = False

    def __post_init__(self) -> None:
        sizes = (
            *self.moving_averages,
            self.volatility_window,
            *self.return_lags,
            self.horizon,
        )
        _require(min(sizes) >= 1, "Windows, lags and the horizon must be positive")
        _require(len(self.moving_averages) > 0, "At least one moving average is needed")
        _require(
            len(set(self.names)) == len(self.names), "Windows and lags must not repeat"
        )
        _require(
            set(self.trend) <= set(self.moving_averages),
            "The trend windows must be among the moving averages",
        )

    @property
    def trend(self) -> tuple[int, int]:
        return self.trend_windows or (
            min(self.moving_averages),
            max(self.moving_averages),
        )

    @property
    def average_names(self) -> tuple[str, ...]:
        return tuple(f"ma{window}" for window in self.moving_averages)

    @property
    def volatility_name(self) -> str:
        return f"rolling_volatility_{self.volatility_window}"

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names, in model input order."""
        return (
            "daily_return",
            *self.average_names,
            self.volatility_name,
            "volume_change",
            *(f"return_lag_{lag}" for lag in self.return_lags),
        )

    @property
    def lookback(self) -> int:
        """The number of bars needed to compute a bar's features, including the bar itself."""
        lag_lookbacks = (lag + 2 for lag in self.return_lags)
        return max(*self.moving_averages, self.volatility_window + 1, *lag_lookbacks)


@dataclass(frozen=True)
class SplitSettings:
    """Train through ``train_end`` or, if unset, on the first ``train_fraction`` of the dates."""

    train_end: date | None = date(2024, 1, 1)
    train_fraction: float = 0.8

    def __post_init__(self) -> None:
        _require(
            0 < self.train_fraction < 1,
            "The training fraction must lie between 0 and 1",
        )


@dataclass(frozen=True)
class LogisticSettings:
    """``reg_param`` is the regularization strength; ``elastic_net`` is the L1 ratio."""

    max_iterations: int = 50
    reg_param: float = 0.01
    elastic_net: float = 0.0


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings (Gini impurity). ``seed`` controls row and feature sampling."""

    trees: int = 80
    max_depth: int = 6
    seed: int = 42


@dataclass(frozen=True)
class RecurrentSettings:
    """Settings for an LSTM with ``units`` hidden units over a ticker's last ``steps`` feature rows.

    Scaled inputs are clipped at ``input_limit`` so that an unadjusted stock split cannot saturate
    the gates. Use ``inf`` to disable clipping.
    """

    steps: int = 8
    units: int = 8
    epochs: int = 4
    batch_size: int = 32
    learning_rate: float = 0.01
    input_limit: float = 5.0
    seed: int = 42


@dataclass(frozen=True)
class BacktestSettings:
    """``transaction_cost`` is charged per unit of turnover; ``risk_free_rate`` is annual.

    ``periods_per_year`` applies to daily bars. Resampled bars use their own annualization factor.
    """

    transaction_cost: float = 0.001
    risk_free_rate: float = 0.0
    periods_per_year: int = 252


@dataclass(frozen=True)
class SweepSettings:
    """Ticker and partition counts used to benchmark the feature job."""

    ticker_counts: tuple[int, ...] = (3, 10)
    partition_counts: tuple[int, ...] = (1, 2, 4)

    def __post_init__(self) -> None:
        for counts in (self.ticker_counts, self.partition_counts):
            _require(
                min(counts, default=0) >= 1,
                "Ticker and partition counts must be positive",
            )


@dataclass(frozen=True)
class StorageSettings:
    """Partitioning settings for tables that are updated in place.

    An update rewrites only the affected partitions. Dated tables are partitioned by ``period`` (day,
    month or year); streaming tables keyed by ticker or series use ``buckets`` hash buckets. Neither
    limits the number of tasks, and a table keeps the layout it was created with.
    """

    period: str = "month"
    buckets: int = 8

    def __post_init__(self) -> None:
        _require(
            self.period in ("day", "month", "year"),
            "The period must be day, month or year",
        )
        _require(self.buckets >= 1, "The number of buckets must be positive")


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, micro-batch and compaction settings for file streams.

    Without a trigger ``interval``, such as ``"1 minute"``, a stream processes the available files
    and stops. A backlog of Parquet files is split into micro-batches of ``files_per_batch``. Streams
    that append to their tables compact small files every ``batches_per_compaction`` batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    batches_per_compaction: int = 50

    def __post_init__(self) -> None:
        counts = self.files_per_batch, self.batches_per_compaction
        _require(
            min(counts) >= 1,
            "Files per batch and batches per compaction must be positive",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level job settings. Models use all features unless ``model_inputs`` is set."""

    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    model_inputs: tuple[str, ...] | None = None
    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    recurrent: RecurrentSettings = RecurrentSettings()
    backtest: BacktestSettings = BacktestSettings()
    sweep: SweepSettings = SweepSettings()
    storage: StorageSettings = StorageSettings()
    stream: StreamSettings = StreamSettings()
    hourly_rates: Mapping[str, float] = field(default_factory=HOURLY_RATES_USD.copy)

    def __post_init__(self) -> None:
        check_model_inputs(self.inputs)

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.features.names if self.model_inputs is None else self.model_inputs

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, default=str)

    @classmethod
    def load(cls, path: str | None = None, changes: Sequence[str] = ()) -> "Settings":
        """Load the defaults, overridden by a local ``.toml`` or ``.json`` file, then ``changes``.

        Each change is a line of TOML, such as ``features.moving_averages=[10, 50]``.
        """
        layers = [tomllib.loads("\n".join(changes))]
        if path is not None:
            parse = json.loads if path.lower().endswith(".json") else tomllib.loads
            layers.insert(0, parse(Path(path).read_text(encoding="utf-8")))
        return _build_settings(cls, layers)


def _build_settings(settings_cls: type, layers: Sequence[Mapping]):
    """Instantiate ``settings_cls`` from nested mappings; later layers override earlier ones."""
    field_types = {f.name: f.type for f in fields(settings_cls)}
    provided = {name for layer in layers for name in layer}
    _require(
        provided <= set(field_types),
        f"Unknown settings: {', '.join(sorted(provided - set(field_types)))}",
    )

    def resolve_value(name: str):
        values = [layer[name] for layer in layers if name in layer]
        value = values[-1]
        if is_dataclass(field_types[name]):
            return _build_settings(field_types[name], values)
        if name == "hourly_rates":
            return reduce(operator.or_, values, HOURLY_RATES_USD)
        if name == "train_end" and isinstance(value, str):
            return date.fromisoformat(value) if value else None
        return tuple(value) if isinstance(value, list) else value

    return settings_cls(**{name: resolve_value(name) for name in provided})
