"""Validation of caller-supplied options, with consistent error messages."""

from collections.abc import Collection


def require_choice(option_name: str, value: object, choices: Collection) -> None:
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(map(str, choices))}"
        )


def require_positive(**values: float) -> None:
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


def require_fraction(**values: float) -> None:
    for name, value in values.items():
        if not 0 <= value <= 1:
            raise ValueError(f"{name} must lie between 0 and 1, not {value}")
