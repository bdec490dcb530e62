"""Base classes and helpers for workloads: typed options, the trial loop and timing."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, fields
from typing import ClassVar, Literal, TypeVar, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.caching import materialized
from millrace.options import require_choice, require_positive

T = TypeVar("T")
Metrics = dict[str, float]

_BOOLEAN_VALUES = {"true": True, "false": False}


def timed(action: Callable[[], T]) -> tuple[T, float]:
    start = time.perf_counter()
    return action(), time.perf_counter() - start


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column with a noop write. ``count`` would let Spark skip sorts and sums."""
    df.write.format("noop").mode("append").save()


def _parse_option(name: str, option_type: type, value: object) -> object:
    text = str(value)
    if get_origin(option_type) is Literal:
        require_choice(name, text, get_args(option_type))
        return text
    if option_type is bool:
        require_choice(name, text.lower(), _BOOLEAN_VALUES)
        return _BOOLEAN_VALUES[text.lower()]
    try:
        return option_type(text)
    except ValueError:
        raise ValueError(
            f"option {name} takes a value of type {option_type.__name__}, not {text!r}"
        ) from None


@dataclass(frozen=True)
class Workload(ABC):
    """Base class for benchmark workloads. Each dataclass field is a configurable option.

    ``num_partitions`` and ``reduce_tasks`` are the input and shuffle partition counts. When 0, they
    are derived from the input size and the session, respectively.
    """

    num_trials: int = 10
    inter_trial_wait: float = 0.0
    random_seed: int = 5
    num_partitions: int = 0
    reduce_tasks: int = 0

    # Whether to regenerate the input for each trial, incrementing the seed.
    fresh_input: ClassVar[bool] = True

    def __post_init__(self) -> None:
        counts = {
            name: value for name, value in vars(self).items() if name.startswith("num_")
        }
        if (
            min(counts.pop("num_partitions"), self.reduce_tasks, self.inter_trial_wait)
            < 0
        ):
            raise ValueError(
                "num_partitions, reduce_tasks and inter_trial_wait must not be negative"
            )
        require_positive(**counts)

    @classmethod
    def from_options(cls, options: Mapping[str, object]) -> "Workload":
        """Validate typed or string options and build a workload. Names may use dashes or underscores."""
        option_types = {field.name: field.type for field in fields(cls)}
        normalized = {name.replace("-", "_"): value for name, value in options.items()}
        for name in normalized:
            require_choice("option", name, option_types)
        return cls(
            **{
                name: _parse_option(name, option_types[name], value)
                for name, value in normalized.items()
            }
        )

    @abstractmethod
    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        """Generate the input for a trial."""

    @abstractmethod
    def trial(self, df: DataFrame) -> Metrics:
        """Run the workload once and return its metrics."""

    def keep(self, df: DataFrame, stack: ExitStack) -> DataFrame:
        """Materialize the input before timing starts."""
        return stack.enter_context(materialized(df)).rows

    def run(self, spark: SparkSession) -> list[Metrics]:
        results = []
        with ExitStack() as stack:
            for trial_index in range(self.num_trials):
                if trial_index:
                    time.sleep(self.inter_trial_wait)
                if self.fresh_input or not trial_index:
                    stack.close()
                    df = self.keep(
                        self.generate(spark, self.random_seed + trial_index), stack
                    )
                results.append(self.trial(df))
        return results


@dataclass(frozen=True)
class TimedWorkload(Workload):
    """A workload whose only metric is elapsed time."""

    @abstractmethod
    def compute(self, df: DataFrame) -> object:
        """Run the computation eagerly, or return a lazy DataFrame for the trial to evaluate."""

    def trial(self, df: DataFrame) -> Metrics:
        def run_to_completion() -> None:
            result = self.compute(df)
            if isinstance(result, DataFrame):
                force_evaluation(result)

        return {"time": timed(run_to_completion)[1]}
