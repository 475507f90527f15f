"""Column expressions and schemas."""

from tickflow.functions import schemas, times

__all__ = ["schemas", "times"]
