"""Jobs that run user-defined code."""

from tallyard.plans.custom.user_steps import (
    custom_grouped_step,
    custom_rows_step,
    custom_scalar_step,
    step_chain_defaults,
)

__all__ = [
    "custom_grouped_step",
    "custom_rows_step",
    "custom_scalar_step",
    "step_chain_defaults",
]
